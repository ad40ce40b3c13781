import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    flatten,
    inline,
    sort_array,
)

from tests.compare import collect_sorted_tuples
from tests.llm.corpus import make_documents_df, prose, table
from tickmood.llm.licenses import LicenseTemplate, scan_licenses


def labels(scanned_df):
    return collect_sorted_tuples(
        scanned_df.select("doc_id", sort_array(array_distinct("matches.label")))
    )


def test_detects_wrapped_or_slightly_reworded_notices(spark):
    texts = [
        "# Permission is hereby granted, free of\n# charge, to any person\n# obtaining a copy of this software",
        prose(1, 500)
        + " permission is hereby granted free of cost to any person obtaining a copy of this software",
        "This work is licensed under the GNU General Public License, version 3. All rights reserved.",
        "permission is hereby granted "
        + prose(2, 100)
        + " free of charge to any person "
        + prose(3, 100)
        + " a copy",
    ]
    expected = [
        (0, ["mit"]),
        (1, ["mit"]),
        (2, ["all-rights-reserved", "gpl"]),
        (3, []),
    ]
    assert labels(scan_licenses(make_documents_df(spark, texts))) == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filters_retain_all_matching_blocks(spark, nothing_fits, threshold):
    rng = random.Random(4)
    templates = [
        LicenseTemplate(f"t{n}", " ".join(rng.choices("abcde", k=n)))
        for n in (2, 3, 5, 6, 8)
    ]
    texts = [rng.choices("abcdef", k=rng.randrange(60)) for _ in range(80)]
    expected = {}
    for doc_id, text in enumerate(texts):
        for label, template_text in templates:
            bigrams = set(pairwise(template_text.split()))
            scores = [
                len(bigrams & set(pairwise(text[start : start + 17]))) / len(bigrams)
                for start in range(0, 60, 8)
            ]
            positions = [
                i
                for i in range(len(text))
                if " ".join(text[i:]).startswith(template_text)
            ]
            if max(scores) >= threshold:
                expected[doc_id, label] = (max(scores), positions)

    scanned_df = scan_licenses(
        make_documents_df(spark, list(map(" ".join, texts))), templates, threshold
    )
    grouped_matches = scanned_df.select("doc_id", inline("matches")).groupBy(
        "doc_id", "label"
    )
    actual_df = grouped_matches.agg(
        F.max("containment"), sort_array(flatten(collect_list("verbatim")))
    )
    assert {row[:2]: row[2:] for row in collect_sorted_tuples(actual_df)} == expected


def test_rows_with_null_or_duplicate_ids_are_scanned_independently(spark):
    rows = [
        (None, "cc by nc"),
        (None, "plain"),
        (1, "cc by nc"),
        (1, "cc by nc"),
        (1, "plain"),
    ]
    expected = [
        (None, []),
        (None, ["cc-by-nc"]),
        (1, []),
        (1, ["cc-by-nc"]),
        (1, ["cc-by-nc"]),
    ]
    assert labels(scan_licenses(table(spark, "documents", rows))) == expected


def test_template_requires_at_least_two_words(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_documents_df(spark, []), [LicenseTemplate("mit", "MIT")])
