"""Tables that stay current while a stream runs: the newest row of every key.

A stream's updates are small and many. Each micro-batch writes its updates to a
folder; from time to time all are merged into a snapshot. A manifest names the
snapshot and the updates since, so a reader opens a bounded number of folders however
long the stream has run, and never sees half a batch. The manifest is replaced as a
whole. A micro-batch that is run again after a failure finds itself in the manifest
and changes nothing.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGED_AFTER = 20


@dataclass
class CurrentTable:
    """``key`` is the name of the key column, and ``schema`` lists it and the other columns."""

    spark: SparkSession
    path: str
    key: str
    schema: str
    merged_after: int = MERGED_AFTER

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, self.spark.sparkContext._jsc.hadoopConfiguration()

    def manifest(self) -> dict:
        """The newest batch in the table, and the folders that hold the table."""
        path, conf = self._file("manifest.json")
        files = path.getFileSystem(conf)
        if not files.exists(path):
            return {"batch": -1, "folders": []}
        with_lines = self.spark.sparkContext._jvm.java.util.Scanner(files.open(path), "UTF-8").useDelimiter("\\A")
        try:
            return json.loads(with_lines.next())
        finally:
            with_lines.close()

    def _replace_manifest(self, manifest: dict) -> None:
        path, conf = self._file("manifest.json")
        new, _ = self._file(f"manifest-{uuid.uuid4().hex}")
        out = path.getFileSystem(conf).create(new)
        out.write(json.dumps(manifest).encode())
        out.close()
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        how = gateway.new_array(rename, 1)
        how[0] = rename.OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), conf).rename(new, path, how)

    def _rows(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, updated_in long"
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _newest(self, rows: DataFrame) -> DataFrame:
        others = [name for name in rows.columns if name not in (self.key, "updated_in")]
        newest = rows.groupBy(self.key).agg(F.max_by(F.struct(*others, "updated_in"), "updated_in").alias("_row"))
        return newest.select(self.key, "_row.*")

    def publish(self, updates: DataFrame, batch_id: int) -> None:
        """Put one micro-batch's updates into the table, at most one a key."""
        manifest = self.manifest()
        if manifest["batch"] >= batch_id:
            return
        folder = f"{self.path}/{uuid.uuid4().hex}"
        updates.withColumn("updated_in", F.lit(batch_id).cast("long")).write.parquet(folder)
        folders = [*manifest["folders"], folder]
        if len(folders) > self.merged_after:
            merged = f"{self.path}/{uuid.uuid4().hex}"
            self._newest(self._rows(folders)).write.parquet(merged)
            folders = [merged]
        self._replace_manifest({"batch": batch_id, "folders": folders})

    def read(self) -> DataFrame:
        """The table as of now."""
        return self._newest(self._rows(self.manifest()["folders"])).drop("updated_in")

    def name_view(self, name: str) -> None:
        """Let a view of the session's catalog show the table as of now."""
        folders = self.manifest()["folders"]
        if not folders:
            return
        names = [column.name for column in self._rows(folders).schema]
        others = ", ".join(f"`{n}`" for n in names if n not in (self.key, "updated_in"))
        rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{folder}`" for folder in folders)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT `{self.key}`, _row.* FROM (SELECT `{self.key}`, "
                       f"max_by(struct({others}), updated_in) AS _row FROM ({rows}) GROUP BY `{self.key}`)")
