"""An isolated workspace for a single job run."""

from pyspark.sql import DataFrame, SparkSession

from tickmood.ml.registry import read_model, save_model
from tickmood.schemas import TableSpec
from tickmood.session import new_workspace_path
from tickmood.sources.archive import POST_TOPIC, QUOTE_TOPIC, Archive
from tickmood.sources.store import Store
from tickmood.sources.tables import ParquetTable
from tickmood.streaming.replay import Replay


class Workspace:
    """A job's source archive, its store (empty by default), and its model, topic and checkpoint paths."""

    def __init__(
        self,
        spark: SparkSession,
        archive_dir: str,
        store_dir: str | None = None,
        model_location: str | None = None,
    ):
        self.archive = Archive(spark, archive_dir)
        self.folder = new_workspace_path(spark, "tickmood")
        self.store = Store(spark, store_dir or f"{self.folder}/store")
        self.checkpoint = f"{self.folder}/checkpoint"
        self.model_location = model_location or f"{self.folder}/model"

    def table(self, spec: TableSpec) -> ParquetTable:
        return self.store.table(spec)

    def install_archived_model(self) -> None:
        save_model(read_model(self.archive), self.model_location)

    def replay(self, name: str, df: DataFrame, order: str) -> Replay:
        return Replay(df, f"{self.folder}/incoming/{name}", order)

    def quote_replay(self, order: str = "msg_offset") -> Replay:
        return self.replay(QUOTE_TOPIC, self.archive.quote_messages(), order)

    def post_replay(self, order: str = "msg_offset") -> Replay:
        return self.replay(POST_TOPIC, self.archive.post_messages(), order)
