"""Jobs that ingest, upsert and clean incremental deliveries of raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.execution import cached
from creditgrove.operators.cleaning import CleaningRules
from creditgrove.operators.deliveries import (
    LINE_KEY,
    select_valid_records,
    parse_lines,
    refused_lines,
)
from creditgrove.operators.groups import latest_per_key
from creditgrove.schema import RECORD_TYPES, to_ddl
from creditgrove.sources.tables import overwrite_partitions, write_table
from creditgrove.sources.versioned import KeyedTable


def ingest_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write valid lines to a typed table and quarantine the rest. Returns the parsed rows of both tables.

    Quarantined rows retain their raw text, their status and any cells that could be parsed.
    """
    is_valid = F.col("status") == "ok"
    with cached(parse_lines(lines)) as parsed:
        valid = write_table(parsed.where(is_valid).drop("line_text"), table_path)
        quarantined = write_table(parsed.where(~is_valid), quarantine_path)
    return valid.unionByName(quarantined.drop("line_text"))


def prepare_deliveries(lines: DataFrame, rules_path: str, table_path: str) -> DataFrame:
    """Apply saved cleaning rules to delivered records, write them to the prepared table, and return that table.

    The table is partitioned by ``file_id``, so reprocessing a file overwrites only that file's rows.
    """
    rules = CleaningRules.load(lines.sparkSession, rules_path)
    prepared = rules.apply(
        select_valid_records(parse_lines(lines)), keep=(*LINE_KEY, "record_id")
    )
    return overwrite_partitions(prepared, table_path, "file_id")


class RecordStore:
    """A table of raw records keyed by ``record_id`` and updated by upserting deliveries."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ["record_id"], to_ddl(RECORD_TYPES))

    def load_export(self, records: DataFrame) -> int:
        """Deduplicate and upsert an export, assuming rows with the same id are identical. Returns the new version."""
        return self.table.write(latest_per_key(records, ["record_id"], ["record_id"]))

    def merge_lines(self, lines: DataFrame, quarantine_path: str) -> int:
        """Upsert the latest delivered row for each record, and quarantine lines that are malformed or have no id.

        Only the delivered records are written, regardless of table size. Returns the new version.
        """
        is_missing_id = (F.col("status") == "ok") & F.col("record_id").isNull()
        validated = parse_lines(lines).withColumn(
            "status", F.when(is_missing_id, "no_id").otherwise(F.col("status"))
        )
        with cached(validated):
            overwrite_partitions(refused_lines(validated), quarantine_path, "file_id")
            return self.table.write(
                latest_per_key(select_valid_records(validated), ["record_id"], LINE_KEY)
            )

    def describe_merge(self, version: int) -> DataFrame:
        """Return the table as of ``version``, with the merge ``action`` applied to each record."""
        previous = self.table.read(version - 1)
        upserts = self.table.read_version(version)
        # Find existing ids with a semi join that uses the upserts, which are usually small, as the build side.
        matched = previous.join(upserts, "record_id", "left_semi").select(
            "record_id", F.lit("updated").alias("action")
        )
        merged = upserts.join(matched, "record_id", "left").na.fill(
            {"action": "inserted"}
        )
        return merged.unionByName(
            previous.join(upserts, "record_id", "left_anti").withColumn(
                "action", F.lit("kept")
            )
        )
