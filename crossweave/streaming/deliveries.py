"""Streaming jobs that watch for new anchor files and link each file independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from crossweave.files import FileSystemPath
from crossweave.operators.joins import lookup_join
from crossweave.operators.linkage import Linker
from crossweave.plans.plants import (
    CROSSWALK_COLUMNS,
    MATCH_RULE,
    load_targets,
    plant_linker,
    registry_of,
)
from crossweave.scratch import materialize, scratch_path
from crossweave.sources.delivered import (
    CsvOptions,
    as_registry,
    check_files,
    locate_lines,
    number_lines,
    parse_lines,
    readable,
    report_dropped,
    report_unusable,
    text_options,
    unread_files,
)
from crossweave.sources.stored import BatchTable
from crossweave.sources.tables import (
    ENTSO,
    GPPD,
    PLATTS,
    REGISTRY_LINES,
    read_table,
    table_path,
)
from crossweave.streaming.batches import StreamJob, read_stream

_UNITS_DDL = """file_name string, entso_unit_id string, plant_name string, unit_name string, n_records bigint,
    platts_unit_id string, gppd_plant_id string"""


def get_delivered_units_table(spark: SparkSession, job_dir: str) -> BatchTable:
    """Return the `crosswalks` table: one row per file and unit, with its first record's names, `n_records` and IDs."""
    return BatchTable(spark, f"{job_dir}/crosswalks", _UNITS_DDL)


def build_file_crosswalks_job(
    stream_df: DataFrame,
    linker: Linker,
    job_dir: str,
    input_dir: str | None = None,
    options: CsvOptions = CsvOptions(),
) -> StreamJob:
    """Build a job that appends a crosswalk for each anchor file to the `crosswalks` table.

    Each file's status and dropped line count are appended to the `files` table.

    `stream_df` is a table of lines, or the output of `locate_lines` for a watched `input_dir`. A file must not span
    micro-batches. A line that would fail a batch load does not stop the stream: its file is skipped as 'flawed'.
    """
    spark = stream_df.sparkSession
    crosswalks_table = get_delivered_units_table(spark, job_dir)
    ddl = "file_name string, status string, missing_columns array<string>, dropped_lines bigint"
    files_table = BatchTable(spark, f"{job_dir}/files", ddl)
    attribute_columns = ["unit_name", *MATCH_RULE.columns]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            _load_inbox_lines(
                batch_df, input_dir, files_table.read(before=batch_id), options
            )
            if input_dir
            else batch_df
        )
        files_df = materialize(check_files(lines_df, [ENTSO], options))
        required_columns = [
            "registry",
            "file_name",
            "line_id",
            "pos",
            "entso_unit_id",
            *attribute_columns,
            "flaw",
        ]
        parsed_df = materialize(
            parse_lines(lines_df, files_df, [ENTSO], options).select(required_columns)
        )
        files_df = files_table.write(
            batch_id, _with_file_status(files_df, parsed_df, options)
        )
        report_unusable(files_df.withColumn("registry", lit(ENTSO.name)))
        report_dropped(parsed_df)
        valid_df = lookup_join(
            readable(parsed_df),
            files_df.where("status = 'usable'").select("file_name"),
            ["file_name"],
            "semi",
        )
        first_record = expr(
            f"min_by(struct({', '.join(attribute_columns)}), struct(pos, line_id)) AS first"
        )
        units_df = valid_df.groupBy("entso_unit_id", "file_name").agg(
            first_record, expr("count(*) AS n_records")
        )
        crosswalks_table.write(
            batch_id, linker.link(units_df.selectExpr("* EXCEPT (first)", "first.*"))
        )

    return StreamJob(
        stream_df,
        job_dir,
        process_batch,
        lambda: crosswalks_table.read().select("file_name", *CROSSWALK_COLUMNS),
    )


def _with_file_status(
    files_df: DataFrame, parsed_df: DataFrame, options: CsvOptions
) -> DataFrame:
    error_aggs = expr("count_if(flaw = 'bad_quoting') AS dropped"), expr(
        f"max({options.is_fatal_sql}) AS is_unfit"
    )
    joined_df = lookup_join(
        files_df,
        parsed_df.where("flaw IS NOT NULL").groupBy("file_name").agg(*error_aggs),
        ["file_name"],
    )
    status_sql = "IF(is_unfit, 'flawed', status) AS status"
    return joined_df.selectExpr(
        "file_name",
        status_sql,
        "missing_columns",
        "coalesce(dropped, 0) AS dropped_lines",
    )


def _load_inbox_lines(
    lines_df: DataFrame,
    input_dir: str,
    processed_files_df: DataFrame,
    options: CsvOptions,
) -> DataFrame:
    """Convert a micro-batch to a table of lines. Zero-byte files yield no stream rows, so they are listed separately."""
    spark = lines_df.sparkSession
    root = FileSystemPath(spark, input_dir)
    text_df = spark.read.text(input_dir, recursiveFileLookup=True)
    unread_df = unread_files(text_df, lines_df, root, ENTSO.name).join(
        processed_files_df, "file_name", "anti"
    )
    file_names = (row.file_name for row in unread_df.toLocalIterator())
    empty_files = [
        name
        for name in file_names
        if not FileSystemPath(spark, f"{input_dir}/{name}").size()
    ]
    return number_lines(lines_df, root, options).unionByName(
        unread_df.where(col("file_name").isin(empty_files))
    )


def watch_anchor_folder(
    spark: SparkSession,
    input_dir: str,
    linker: Linker,
    job_dir: str,
    options: CsvOptions = CsvOptions(),
) -> StreamJob:
    """Build a job that links CSV files moved into `input_dir`, parsed with `options`. See `build_file_crosswalks_job`."""
    text_df = spark.readStream.text(input_dir, **text_options(options))
    return build_file_crosswalks_job(
        locate_lines(text_df, ENTSO.name), linker, job_dir, input_dir, options
    )


def link_deliveries(
    spark: SparkSession,
    data_dir: str,
    input_dir: str,
    output: str | None = None,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Link the anchor files in `input_dir` to the targets in `data_dir` and return the full `crosswalks` table."""
    job_dir = output or scratch_path(spark, "deliveries")
    watch_anchor_folder(
        spark, input_dir, plant_linker(load_targets(spark, data_dir)), job_dir, options
    ).catch_up()
    return get_delivered_units_table(spark, job_dir).read()


def stream_link_anchor_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a crosswalk for each anchor file in `registry_lines`, linked against the target files in that table."""
    lines_df = read_table(spark, data_dir, REGISTRY_LINES)
    layouts = [PLATTS, GPPD]
    targets_df = materialize(
        readable(parse_lines(lines_df, check_files(lines_df, layouts), layouts)).drop(
            "raw_line"
        )
    )
    linker = plant_linker(
        [registry_of(layout, as_registry(targets_df, layout)) for layout in layouts]
    )
    stream_df = read_stream(spark, table_path(data_dir, REGISTRY_LINES), REGISTRY_LINES)
    job_dir = output or scratch_path(spark, "file-crosswalks")
    return build_file_crosswalks_job(
        stream_df.where(f"registry = '{ENTSO.name}'"), linker, job_dir
    ).catch_up()
