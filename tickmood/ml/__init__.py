"""Text model for predicting the next price move: embedding, classification, training and persistence."""
