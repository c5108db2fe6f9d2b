"""Export the fact table as JSON documents, one per location and day."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
)

from skyledger.functions.clock import date_of
from skyledger.operators.hours import filter_not_null
from skyledger.operators.joins import lookup_join
from skyledger.operators.layout import compute_num_partitions
from skyledger.schemas import DAY_KEY, HOUR_KEY, POINT_READING
from skyledger.scratch import materialize_with_count, materialize_with_metrics
from skyledger.sources.points import record_fields
from skyledger.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPORT_TABLE = "weather_documents"
PART_RECORDS = 10_000


@dataclass(frozen=True)
class ExportResult:
    """Result of :func:`export_documents`."""

    folder: str
    parts: int
    records_written: int
    rows_skipped: int


def export_documents(
    warehouse: Warehouse,
    fact: DataFrame,
    folder: str | None = None,
    part_records: int = PART_RECORDS,
) -> ExportResult:
    """Write the output of :func:`build_document_parts` under ``folder`` as the current export.

    The ``weather_documents`` table points to the previous export until this one completes. Readers
    without catalog access should use the last subfolder, by name, that has a ``_SUCCESS`` file.
    """
    write_result = warehouse.replace(
        EXPORT_TABLE, build_document_parts(fact, part_records), under=folder
    )
    record_count = (
        warehouse.read(EXPORT_TABLE).agg(F.sum("record_count")).first()[0] or 0
    )
    result = ExportResult(
        write_result.folder,
        write_result.rows,
        record_count,
        fact.count() - record_count,
    )
    log.info("%s", result)
    return result


def build_document_parts(
    fact: DataFrame, part_records: int = PART_RECORDS
) -> DataFrame:
    """Build JSON arrays with one object per fact row, in time order by ``part_no`` within a day.

    A location-day is a single part unless refetches pushed it over ``part_records``. In that case
    each hour is split into parts of roughly that size, which bounds payload and task size. In
    multipart hours, exact duplicates are collapsed into one row and a count. All other rows are
    shuffled only once, with the number of partitions derived from the row count.
    """
    # Adding zero normalizes -0.0 to 0.0, so grouped and ungrouped rows serialize identically.
    normalized_cols = {
        name: col(name) + 0.0 for name in POINT_READING.names if name != "validdate"
    }
    readings = (
        filter_not_null(fact, *HOUR_KEY)
        .select("location_id", *POINT_READING.names)
        .withColumns(normalized_cols)
    )
    partitioned_df = (
        _assign_part_numbers(readings, part_records)
        .withColumn("observation_date", date_of("validdate"))
        .repartition(
            compute_num_partitions(fact.sparkSession, readings.count()),
            *DAY_KEY,
            "part_no",
        )
        .select(*DAY_KEY, "part_no", struct(*record_fields()).alias("record"), "copies")
    )

    def serialize_copies(entry: Column) -> Column:
        record_json = to_json(entry["record"], {"ignoreNullFields": "false"})
        return array_join(array_repeat(record_json, entry["copies"].cast("int")), ",")

    sorted_records = sort_array(
        collect_list(struct("record.validdate", "record", "copies"))
    )
    return partitioned_df.groupBy(*DAY_KEY, "part_no").agg(
        F.sum("copies").alias("record_count"),
        F.min("record.validdate").alias("first_ms"),
        F.max("record.validdate").alias("last_ms"),
        _json_array(transform(sorted_records, serialize_copies)).alias("payload"),
    )


def merge_document_parts(parts: DataFrame) -> DataFrame:
    """Merge parts into one JSON array per location and day. Each array must fit in 2 GB.

    Single-part days are already complete, so only multipart days are aggregated.
    """
    output_cols = [*DAY_KEY, "record_count", "first_ms", "last_ms", "payload"]
    extra_parts_by_day = parts.filter(col("part_no") > 0).groupBy(*DAY_KEY)
    multipart_days, (day_count, extra_records) = materialize_with_metrics(
        extra_parts_by_day.agg(F.sum("record_count").alias("records")),
        count("*"),
        F.sum("records"),
    )
    if not day_count:
        return parts.select(*output_cols)
    single_part_df, multipart_df = (
        lookup_join(
            parts,
            multipart_days.select(*DAY_KEY),
            DAY_KEY,
            how,
            table_rows=day_count,
            hot_keys=False,
        )
        for how in ("left_anti", "left_semi")
    )
    json_objects = substring("payload", 2, length("payload") - 2).alias("objects")
    sorted_objects = sort_array(collect_list(struct("part_no", json_objects)))[
        "objects"
    ]
    merged_df = (
        multipart_df.repartition(
            compute_num_partitions(
                parts.sparkSession, extra_records + day_count * PART_RECORDS
            ),
            *DAY_KEY,
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            _json_array(sorted_objects).alias("payload"),
        )
    )
    return single_part_df.select(*output_cols).unionByName(merged_df)


def _assign_part_numbers(df: DataFrame, part_records: int) -> DataFrame:
    """Add ``part_no`` and ``copies``, the number of identical rows each output row represents."""
    part_plan, (hour_count, multipart_hour_count) = materialize_with_metrics(
        _plan_multipart_days(df, part_records), count("*"), count_if(col("parts") > 1)
    )
    planned_df = lookup_join(df, part_plan, HOUR_KEY, table_rows=hour_count).fillna(
        {"first_part": 0, "parts": 1}
    )
    single_part_df = planned_df.filter(col("parts") == 1).select(
        *df.columns,
        col("first_part").alias("part_no"),
        lit(1).cast("long").alias("copies"),
    )
    if not multipart_hour_count:
        return single_part_df
    bundle_indices = sequence(lit(0), ceil(col("count") / part_records) - 1)
    copies = least(col("count") - col("bundle") * part_records, lit(part_records))
    part_offset = pmod(F.hash(*POINT_READING.names) + col("bundle"), col("parts"))
    multipart_df = (
        planned_df.filter(col("parts") > 1)
        .groupBy(*planned_df.columns)
        .count()
        .withColumn("bundle", explode(bundle_indices))
        .withColumns({"part_no": col("first_part") + part_offset, "copies": copies})
    )
    return single_part_df.unionByName(multipart_df.select(*single_part_df.columns))


def _plan_multipart_days(df: DataFrame, part_records: int) -> DataFrame:
    """Compute ``first_part`` and the number of ``parts`` for each hour of a multipart day."""
    keys = df.select(*HOUR_KEY, date_of("validdate").alias("observation_date"))
    multipart_days, day_count = materialize_with_count(
        keys.groupBy(*DAY_KEY)
        .count()
        .filter(col("count") > part_records)
        .select(*DAY_KEY)
    )
    part_count = ceil(col("count") / part_records)
    first_part = (
        F.sum(part_count).over(Window.partitionBy(*DAY_KEY).orderBy("validdate"))
        - part_count
    )
    return (
        lookup_join(keys, multipart_days, DAY_KEY, "left_semi", table_rows=day_count)
        .groupBy(*DAY_KEY, "validdate")
        .count()
        .select(*HOUR_KEY, first_part.alias("first_part"), part_count.alias("parts"))
    )


def _json_array(elements: Column) -> Column:
    return concat(lit("["), array_join(elements, ","), lit("]"))
