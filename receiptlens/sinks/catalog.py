"""Tables that are replaced as a whole, all tables of a load at once.

Each run writes every table's files into a fresh folder
``<root>/<namespace>.db/<table>/run=<run id>``.  When all of them are written, a
small version file that names the folders of all tables is created in
``_versions`` beside them.  That file is the only switch: ``read`` follows the
newest one, so readers see all tables of a load together, and a job killed at
any moment leaves all tables old or all new.  The entries in the catalog, for
readers in SQL, are moved to the same folders right after, and put right the
next time the namespace is opened if a job was killed in between.

A version knows the one before it, so a load can be taken back without loading
again.  ``clear`` deletes the files of older versions.  It deletes only folders
that were written in the same run, and names the others.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Run folders written by this process.
WRITTEN: set[str] = set()


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


@dataclass
class TableStore:
    spark: SparkSession
    namespace: str
    root: str | None = None

    def __post_init__(self) -> None:
        if self.root is None:
            self.root = self.spark.conf.get("spark.sql.warehouse.dir")
        self.root = self.root.rstrip("/")

    # Namespace and tables ---------------------------------------------------

    def ensure_namespace(self) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(self.namespace)}")
        self._show(self.version())

    def qualified(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def exists(self, table: str) -> bool:
        return table in self.version()["tables"] or self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str, version: dict | None = None) -> DataFrame:
        """A table as the newest or the given version has it."""
        entry = (version or self.version())["tables"].get(table)
        if entry is None:
            return self.spark.table(self.qualified(table))
        return self.spark.read.schema(StructType.fromDDL(entry["schema"])).parquet(entry["location"])

    # Versions ---------------------------------------------------------------

    def _files(self, path: str):
        """Hadoop's view of a path: its file system and the path."""
        jvm = self.spark.sparkContext._jvm
        found = jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), found

    def _versions(self) -> list[dict]:
        """All versions, oldest first."""
        system, folder = self._files(f"{self.root}/{self.namespace}.db/_versions")
        found = []
        for path in sorted(str(f.getPath()) for f in system.listStatus(folder)) if system.exists(folder) else []:
            stream = system.open(self._files(path)[1])
            try:
                found.append(json.loads(bytes(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))))
            except ValueError:  # a job was killed while it wrote the file, which therefore never counted
                pass
            finally:
                stream.close()
        return found

    def version(self) -> dict:
        """The newest version: ``number``, ``before`` (the number of the version it replaced) and ``tables``."""
        return (self._versions() or [{"number": 0, "before": None, "tables": {}}])[-1]

    def _commit(self, tables: dict, before: int | None, label: str | None) -> None:
        """Create the next version file, which fails if another job has done so meanwhile."""
        system, folder = self._files(f"{self.root}/{self.namespace}.db/_versions")
        taken = [int(f.getPath().getName().split(".")[0]) for f in system.listStatus(folder)] if system.exists(folder) else []
        number = max(taken, default=0) + 1
        made = {"number": number, "before": before, "label": label, "tables": tables}
        out = system.create(self._files(f"{self.root}/{self.namespace}.db/_versions/{number:012d}.json")[1], False)
        out.write(bytearray(json.dumps(made).encode()))
        out.close()
        self._show(made)

    def _show(self, version: dict) -> None:
        """Make the catalog's entries follow a version."""
        for table, entry in version["tables"].items():
            if self.definition(table) != (entry["location"], entry["schema"]):
                self.point(table, entry["location"], entry["schema"])

    def readable(self) -> list[dict]:
        """The newest version and the one before it, if there is one."""
        known = {v["number"]: v for v in self._versions()}
        newest = self.version()
        return [newest, *([known[newest["before"]]] if newest["before"] in known else [])]

    def undo(self) -> None:
        """Take the last load back: all tables are again those of the version before it."""
        newest, *earlier = self.readable()
        if not earlier or not all(self._exists(entry["location"]) for entry in earlier[0]["tables"].values()):
            raise ValueError(f"{self.namespace} has no version to go back to")
        self._commit(earlier[0]["tables"], earlier[0]["before"], earlier[0]["label"])
        for table in newest["tables"].keys() - earlier[0]["tables"].keys():
            self.spark.sql(f"DROP TABLE IF EXISTS {_quote(self.qualified(table))}")

    def _exists(self, path: str) -> bool:
        system, found = self._files(path)
        return system.exists(found)

    def clear(self, versions: int = 2) -> list[str]:
        """Delete the files of all but the newest one or two versions; returns folders of earlier runs, which stay."""
        kept = {self._folder(e["location"]) for v in self.readable()[:versions] for e in v["tables"].values()}
        old = {self._folder(e["location"]) for v in self._versions() for e in v["tables"].values()} - kept
        for folder in old & WRITTEN:
            system, path = self._files(folder)
            system.delete(path, True)
            WRITTEN.discard(folder)
        return sorted(folder for folder in old if self._exists(folder))

    @staticmethod
    def _folder(location: str) -> str:
        """The run folder that holds a location."""
        head, mark, tail = location.partition("/run=")
        return head + mark + tail.split("/")[0]

    # Files --------------------------------------------------------------------

    def new_run_dir(self, table: str, run_id: str) -> str:
        return f"{self.root}/{self.namespace}.db/{table}/run={run_id}"

    @staticmethod
    def new_run_id() -> str:
        return uuid.uuid4().hex

    def point(self, table: str, location: str, schema_ddl: str) -> None:
        """Make the catalog's entry of a table read exactly these columns of the files at ``location`` (metadata only)."""
        name, before = _quote(self.qualified(table)), self.definition(table)
        if before and before[1] == schema_ddl:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(name)
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet LOCATION '{location}'")

    def definition(self, table: str) -> tuple[str, str] | None:
        """Folder and columns of a table in the catalog, None if it does not exist."""
        if not self.spark.catalog.tableExists(self.qualified(table)):
            return None
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(self.qualified(table))}")
        location = described.where("col_name = 'Location'").first()["data_type"]
        schema = self.spark.table(self.qualified(table)).schema.toDDL()
        return location.removeprefix("file:") if self.root.startswith("/") else location, schema

    def write_files(self, df: DataFrame, location: str, partition_by: str | None = None) -> None:
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.save(location)
        WRITTEN.add(self._folder(location))

    def publish(self, locations: Mapping[str, str], schemas: Mapping[str, str] | None = None, label: str | None = None) -> None:
        """Switch several tables to already written folders, all at once; other tables stay as they are."""
        self.ensure_namespace()
        newest, tables = self.version(), {}
        for table, location in locations.items():
            files = self.spark.read.parquet(location)
            schema = StructType.fromDDL(schemas[table]) if table in (schemas or {}) else files.schema
            tables[table] = {"location": location, "schema": schema.toDDL()}
        self._commit(newest["tables"] | tables, newest["number"] or None, label)

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write each frame to a new run folder, then publish them all together."""
        run_id = self.new_run_id()
        locations = {}
        for table, df in tables.items():
            loc = self.new_run_dir(table, run_id)
            self.write_files(df, loc)
            locations[table] = loc
        self.publish(locations)
        return locations

    def row_count(self, location: str) -> int:
        return self.spark.read.parquet(location).count()
