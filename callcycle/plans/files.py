"""File ingestion jobs. Each accepts the ``inbox_files`` table or ``inbox.read_folder`` output."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from callcycle.functions import cells
from callcycle.operators.file_loads import FileLoadResult
from callcycle.operators.ordering import assign_sparse_numbers
from callcycle.provenance import code_version, compute_digest
from callcycle.quality.findings import as_findings, review
from callcycle.relational import ObservedMetrics, create_local_df, named, union_by_name
from callcycle.session import run_concurrently
from callcycle.sources import inbox
from callcycle.sources.landing import (
    COLUMNS,
    EXTRACT_CELLS,
    OPTIONAL_TABLES,
    get_schema_ddl,
)
from callcycle.sources.layouts import INBOX_LAYOUTS, LANDING_LAYOUTS, FileLayout
from callcycle.sources.scan import ScanResult, scan_files
from callcycle.storage.linked import LinkedTable
from callcycle.storage.scratch import keep
from callcycle.storage.versions import Version, VersionStore

CSV_KINDS = ("checkins", "orders")
WORKBOOK_KINDS = ("plan", "positions", "targets")
# A row ID holds the file number in its high bits and the line number in this many low bits.
_LINE_BITS = 32
# This module and its imports determine how files are parsed, so they define the reader version.
READER = "plans/files.py"
_BAD_CELLS_SCHEMA = "file_path string, row_no long, field string, cell string"


def save_inventory(files: DataFrame, folder: str) -> DataFrame:
    """Save the inventory of eligible files as a new manifest, and return it."""
    with VersionStore(files.sparkSession, folder).new() as version:
        version.write("manifest", inbox.build_inventory(files))
    return version.read("manifest")


def scan_inbox(files: DataFrame, folder: str, kinds: tuple[str, ...]) -> ScanResult:
    """Decode eligible files of the given kinds, and record unreadable files with the reason."""
    layouts = {kind: INBOX_LAYOUTS[kind] for kind in kinds}
    scan = scan_files(inbox.filter_eligible(files, layouts), layouts)
    with VersionStore(files.sparkSession, folder).new() as version:
        version.write("unreadable_files", scan.unreadable())
    return scan


def save_load(load_result: FileLoadResult, folder: str) -> DataFrame:
    """Write a load's typed rows and its list of rejected files, and return the written rows."""
    rejected_df = load_result.verdicts.filter("NOT accepted").selectExpr(
        "file_path", "verdict AS reason"
    )
    spark = rejected_df.sparkSession
    with VersionStore(spark, folder).new() as version:
        write_tasks = [
            lambda: version.write("rows", load_result.rows, ["month"]),
            lambda: version.write("refused_files", rejected_df),
        ]
        run_concurrently(spark, write_tasks)
    return version.read("rows")


def land_files(
    files: DataFrame,
    folder: str,
    listed_at: datetime,
    strict: bool = False,
    layouts: Mapping[str, FileLayout] = LANDING_LAYOUTS,
    force: bool = False,
) -> Version:
    """Ingest delivered files of all kinds into a new landing zone version under ``folder``.

    The version's path is the input to every other job. Its ``files`` table records each file's
    status in ``verdict``: ``landed``, ``lock_file``, ``unknown_file``, ``misplaced``,
    ``unreadable`` or ``bad_header``. Text is loaded unchanged. An unparseable date or amount is
    loaded as null and recorded in ``unreadable_cells``. In strict mode, such a cell fails the job,
    as does any skipped file other than a lock file.

    Row IDs are ordered by path and line number, and a file's IDs are stable across runs. Every
    file is hashed, but is only ``decoded`` if its content, its layout or the reader code changed;
    otherwise its existing rows and status are reused.

    Args:
        listed_at: When the files were collected, using the same clock as their modification times.
        force: Decode every file, even if unchanged.
    """
    spark = files.sparkSession
    version_store = VersionStore(files.sparkSession, folder)
    earlier = version_store.latest()
    base = earlier if earlier and earlier.links and not force else None
    settings = {
        "layouts": {kind: asdict(layout) for kind, layout in layouts.items()},
        "reader": code_version(READER),
    }
    classified_df = inbox.classify_files(files, layouts)
    eligible_df = classified_df.filter("left_out IS NULL")
    list_files = partial(_build_listing, eligible_df, settings, earlier, base)
    if base:
        listing = list_files()
        to_decode_df = listing.filter("decoded")
        changed_df = eligible_df.join(to_decode_df, "file_path", "left_semi")
        decoded = (
            _DecodedFiles({}, [], [])
            if to_decode_df.isEmpty()
            else _DecodedFiles.of(changed_df, layouts)
        )
    else:
        listing, decoded = run_concurrently(
            spark, [list_files, lambda: _DecodedFiles.of(eligible_df, layouts)]
        )

    bad_cell_dfs = [create_local_df(spark, [], _BAD_CELLS_SCHEMA), *decoded.bad_cells]
    if base:
        unchanged_df = listing.filter("NOT decoded")
        bad_cell_dfs.append(
            base.read("unreadable_cells").join(unchanged_df, "file_path", "left_semi")
        )
    metrics = ObservedMetrics(
        _build_file_statuses(classified_df, listing, decoded),
        landed="collect_set(if(verdict = 'landed', source_table, NULL))",
    )
    statuses_df = keep(metrics.rows, "file_verdicts")
    rejected_df = statuses_df.filter("verdict NOT IN ('landed', 'lock_file')")
    findings = [
        as_findings(
            rejected_df.select("file_path", "verdict"), "unusable_files", "file_path"
        ),
        as_findings(union_by_name(bad_cell_dfs), "unreadable_cells", "file_path"),
    ]
    required_tables = {layout.table for layout in layouts.values()} - OPTIONAL_TABLES
    with version_store.new(
        findings=review(union_by_name(findings), strict), built_with=settings
    ) as version:
        metadata_tables = {
            "file_listing.parquet": _union_with_previous_listing(
                listing, listed_at, earlier
            ),
            "files": statuses_df,
            "unreadable_cells": union_by_name(bad_cell_dfs),
        }
        write_tasks = [
            partial(version.write, *entry) for entry in metadata_tables.items()
        ]
        for table in required_tables.union(metrics.values()["landed"]):
            write_tasks.append(
                partial(_write_rows, version, base, table, listing, decoded)
            )
        run_concurrently(spark, write_tasks)
    return version


@dataclass(frozen=True)
class _DecodedFiles:
    """Raw rows for each table with a valid file, plus file errors, counts and unparseable cells."""

    rows: dict[str, DataFrame]
    facts: list[DataFrame]
    bad_cells: list[DataFrame]

    @classmethod
    def of(cls, files: DataFrame, layouts: Mapping[str, FileLayout]) -> _DecodedFiles:
        scan = scan_files(files, layouts)
        conformed_df = scan.conformed_files()
        kinds = (
            conformed_df.filter("fault IS NULL")
            .select("source_kind")
            .distinct()
            .collect()
        )
        raw_tables = {
            layouts[kind].table: scan.named_rows(conformed_df, kind)
            for (kind,) in kinds
        }
        parse_error_dfs = list(_find_unparseable_cells(raw_tables))
        bad_cell_dfs = (
            [keep(union_by_name(parse_error_dfs), "unreadable_cells")]
            if parse_error_dfs
            else []
        )
        file_stats = [
            conformed_df.select("file_path", "fault"),
            scan.records.selectExpr("file_path", "bigint(row_no > 1) AS n_rows"),
            *(df.selectExpr("file_path", "1L AS n_cells") for df in bad_cell_dfs),
        ]
        return cls(raw_tables, file_stats, bad_cell_dfs)


def _build_listing(
    files: DataFrame, settings: dict, earlier: Version | None, base: Version | None
) -> DataFrame:
    """List each file with its number, fingerprint and a ``decoded`` flag set if it needs decoding.

    Unchanged files reuse their metadata from ``base``.
    """
    hashed_df = keep(inbox.fingerprint_files(files), "hashed_files")
    previous_numbers_df = earlier and _read_latest_listing(earlier).selectExpr(
        "file_path", "row_id AS number"
    )
    numbers_df = assign_sparse_numbers(
        hashed_df.select("file_path"), previous_numbers_df, limit=1 << 63 - _LINE_BITS
    )

    def build_kind_row(kind: str, layout: dict) -> tuple:
        table = layout["table"]
        next_commit = (
            base.links[table]["number"] + 1 if base and table in base.links else 0
        )
        return (
            kind,
            table,
            compute_digest(layout, settings["reader"], COLUMNS[table]),
            next_commit,
        )

    kinds_df = create_local_df(
        files.sparkSession,
        [build_kind_row(*entry) for entry in settings["layouts"].items()],
        "source_kind string, source_table string, reading string, stored_in int",
    )
    listing = (
        hashed_df.join(numbers_df, "file_path")
        .join(broadcast(kinds_df), "source_kind")
        .withColumn(
            "fingerprint", expr("md5(concat_ws(' ', content_md5, number, reading))")
        )
        .withColumn("decoded", lit(True))
    )
    if base:
        previous_df = base.read("files").selectExpr(
            "file_path",
            "fingerprint",
            "stored_in AS was_stored_in",
            "nullif(verdict, 'landed') AS fault",
            "landed_rows AS n_rows",
            "unreadable_cells AS n_cells",
        )
        listing = listing.join(
            previous_df, ["file_path", "fingerprint"], "left"
        ).withColumns(
            {
                "decoded": isnull("was_stored_in"),
                "stored_in": coalesce("was_stored_in", "stored_in"),
            }
        )
    return keep(listing, "listing")


def _read_latest_listing(version: Version) -> DataFrame:
    return version.read("file_listing.parquet").filter("row_id > 0")


def _union_with_previous_listing(
    listing: DataFrame, listed_at: datetime, earlier: Version | None
) -> DataFrame:
    """Union the current listing (``row_id`` is the file number) with the previous one (negated)."""
    metadata_cols = named(
        row_id="number",
        listed_at=f"TIMESTAMP_NTZ '{listed_at:%Y-%m-%d %H:%M:%S.%f}'",
        source_kind="substring_index(source_kind, '/', 1)",
        content_hash="content_md5",
    )
    listings = [
        listing.select("file_path", "size_bytes", "modified_at", *metadata_cols)
    ]
    if earlier:
        listings.append(
            _read_latest_listing(earlier).withColumn("row_id", -col("row_id"))
        )
    return union_by_name(listings).select(*COLUMNS["file_listing"])


def _build_file_statuses(
    files: DataFrame, listing: DataFrame, decoded: _DecodedFiles
) -> DataFrame:
    listing_cols = ["source_table", "fingerprint", "stored_in", "decoded"]
    all_files_df = files.selectExpr(
        "file_path", "left_out AS fault", "0L n_rows", "0L n_cells"
    )
    agg_exprs = named(
        verdict="coalesce(max(fault), 'landed')",
        landed_rows="if(count(fault) = 0, sum(n_rows), 0)",
        unreadable_cells="sum(n_cells)",
        **{name: f"max({name})" for name in listing_cols},
    )
    return (
        union_by_name([all_files_df, listing, *decoded.facts])
        .groupBy("file_path")
        .agg(*agg_exprs)
    )


def _write_rows(
    version: Version,
    base: Version | None,
    table: str,
    listing: DataFrame,
    decoded: _DecodedFiles,
) -> None:
    """Insert the decoded files' rows into a table, deleting old rows of changed or removed files."""
    target_table = LinkedTable.continued(version, table, base, key=["source_file"])
    output_df = create_local_df(version.spark, [], get_schema_ddl(table))
    if table in decoded.rows:
        id_offsets_df = listing.selectExpr(
            "file_path AS source_file", f"shiftleft(number, {_LINE_BITS}) AS first_id"
        )
        raw_df = decoded.rows[table].join(id_offsets_df, "source_file")
        raw_df = raw_df.withColumn("row_id", expr("first_id + row_id"))
        typed_cols = {
            name: _cast_to_landing_type(raw_df, name, dtype)
            for name, dtype in COLUMNS[table].items()
        }
        output_df = raw_df.select(named(**typed_cols))
    if not target_table.version():
        target_table.rewrite(output_df)
        return
    stale_files_df = (
        base.read("files")
        .filter(col("source_table") == table)
        .join(listing.filter("NOT decoded"), "file_path", "left_anti")
        .selectExpr("file_path AS source_file")
    )
    if table in decoded.rows or not stale_files_df.isEmpty():
        target_table.replace(output_df, delete=stale_files_df)


def _find_unparseable_cells(raw_tables: Mapping[str, DataFrame]) -> Iterator[DataFrame]:
    """For each table with date or amount columns, yield the non-blank cells that fail to parse."""
    for table, df in raw_tables.items():
        error_exprs = [
            when(
                (cells.trim_whitespace(name) != "")
                & _cast_to_landing_type(df, name, dtype).isNull(),
                struct(*named(field=lit(name), cell=name)),
            )
            for name, dtype in EXTRACT_CELLS[table].items()
            if dtype != "string"
        ]
        if error_exprs:
            location_cols = named(file_path="source_file", row_no="row_id")
            yield df.select(*location_cols, inline(array_compact(array(*error_exprs))))


def _cast_to_landing_type(raw_df: DataFrame, name: str, dtype: str) -> Column:
    """Cast a raw column to its landing type. Dates may be in ISO or day-first format."""
    if name not in raw_df.columns:
        return lit(None).cast(dtype)
    if dtype == "date":
        return coalesce(cells.parse_iso_date(name), cells.day(name))
    return col(name).try_cast(dtype)
