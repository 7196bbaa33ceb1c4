"""Reader for an enrollment system extract: a directory with one Parquet table per source."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterline.sources.files import Location
from rosterline.sources.schemas import SOURCE_SCHEMAS


@dataclass
class Extract:
    """The raw tables under ``root``, each a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    root: str
    _scans: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def table(self, name: str) -> DataFrame:
        """Read a source table with its declared schema. Memoized so files are listed only once."""
        if name not in self._scans:
            reader = self.spark.read.schema(SOURCE_SCHEMAS[name])
            self._scans[name] = reader.parquet(f"{self.root}/{name}.parquet")
        return self._scans[name]

    def optional_table(self, name: str) -> DataFrame | None:
        """Read a source table, or return None if it is missing from the extract."""
        exists = Location(self.spark, f"{self.root}/{name}.parquet").exists()
        return self.table(name) if exists else None

    def details(self, kind: str) -> DataFrame:
        """Return member details by kind: LANGUAGE, ETHNICITY, CONTACT or UDT (named attributes)."""
        return self.table("member_detail").filter(col("detail_kind") == kind)

    def crosswalk(self, name: str) -> DataFrame:
        """Return the COUNTY or LANGUAGE crosswalk."""
        return self.table("code_xwalk").filter(col("xwalk_name") == name)
