"""Decode source files, each with its own header, into a single DataFrame of records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    map_values,
    transform,
    when,
)

from callcycle.functions import cells
from callcycle.relational import fits_single_task, named, union_by_name
from callcycle.session import get_shuffle_partitions
from callcycle.sources.csv_records import read_csv_lines, parse_csv_records
from callcycle.sources.layouts import INBOX_LAYOUTS, FileLayout
from callcycle.sources.workbooks import read_workbook_records
from callcycle.storage.scratch import keep


@dataclass(frozen=True)
class ScanResult:
    """File metadata and decoded records from a scan.

    Attributes:
        files: One row per file, with its ``headers`` and, if it is unreadable, its ``problem``.
        records: The rows of the readable files as arrays of ``cells``, headers included.
    """

    files: DataFrame
    records: DataFrame
    layouts: Mapping[str, FileLayout]

    def unreadable(self) -> DataFrame:
        """Return the unreadable files with their failure reasons."""
        return self.files.filter("problem IS NOT NULL").selectExpr(
            "file_path", "problem AS reason"
        )

    def cells(self) -> DataFrame:
        """Return non-empty cells with row and column numbers. ``cell_type`` is null for CSV."""
        exploded = self.records.selectExpr("*", "posexplode(cells) AS (position, cell)")
        return exploded.filter("cell IS NOT NULL").selectExpr(
            "file_path",
            "row_no",
            "position + 1 AS col_no",
            "cell_types[position] AS cell_type",
            "cell",
        )

    def header_map(self) -> DataFrame:
        """Map each layout field to its column number in every readable, non-empty file.

        Headers are normalized before matching. ``verdict`` is ``found``, ``ambiguous``,
        ``missing``, or ``absent`` for a missing optional field.
        """
        fields = _build_layout_fields_df(self.files.sparkSession, self.layouts)
        matches = """filter(
            transform(headers, (header, position) -> if(
                exists(names, name -> header = name
                    OR by_prefix AND startswith(header, name)
                    OR by_suffix AND endswith(header, ' ' || name)),
                position + 1, NULL)),
            col_no -> col_no IS NOT NULL)"""
        return (
            self.files.filter("problem IS NULL AND has_cells")
            .withColumn(
                "headers", transform("headers", lambda header: cells.folded(header))
            )
            .join(broadcast(fields), "source_kind")
            .withColumn("matches", expr(matches))
            .selectExpr(
                "file_path",
                "field",
                "if(size(matches) = 1, matches[0], NULL) AS col_no",
                """CASE WHEN size(matches) = 1 THEN 'found' WHEN size(matches) > 1 THEN 'ambiguous'
                        WHEN optional THEN 'absent' ELSE 'missing' END AS verdict""",
            )
        )

    def conformed_files(self) -> DataFrame:
        """Return each file's field mapping in ``columns`` and any rejection reason in ``fault``.

        ``unlisted`` holds the normalized header of each unmapped column, and null for mapped ones.
        """
        column_mappings = (
            self.header_map()
            .groupBy("file_path")
            .agg(
                *named(
                    columns="map_from_entries(collect_list(struct(field, col_no)))",
                    conforms="bool_and(verdict IN ('found', 'absent'))",
                )
            )
        )
        unmapped = transform(
            "headers",
            lambda header, position: when(
                array_position(map_values("columns"), position + 1) == 0,
                cells.folded(coalesce(header, lit(""))),
            ),
        )
        files = self.files.join(column_mappings, "file_path", "left").withColumn(
            "unlisted", unmapped
        )
        conformed = files.selectExpr(
            "file_path",
            "source_kind",
            "columns",
            "unlisted",
            """CASE WHEN problem IS NOT NULL THEN 'unreadable'
                    WHEN conforms IS NOT TRUE THEN 'bad_header' END AS fault""",
        )
        return keep(conformed, "conformed_files")

    def named_rows(self, conformed_files: DataFrame, kind: str) -> DataFrame:
        """Return the data rows of one source kind's valid files, with landing table column names.

        ``row_id`` is the row number within the file. ``other_cells`` holds the non-empty values of
        unmapped columns, sorted so that column order doesn't matter. Rows are rebalanced so that a
        large file is not parsed by a single task.
        """
        field_names = list(self.layouts[kind].headers)
        column_numbers = [f"columns['{name}'] AS {name}_column" for name in field_names]
        valid_files = conformed_files.filter("fault IS NULL")
        field_exprs = [
            f"try_element_at(cells, {name}_column) AS {name}" for name in field_names
        ]
        unmapped_cells = """filter(zip_with(unlisted, cells, (header, cell) -> array(header, cell)),
                           pair -> pair[0] IS NOT NULL AND pair[1] IS NOT NULL)"""
        field_exprs.append(f"to_json(sort_array({unmapped_cells})) AS other_cells")
        return (
            self.records.filter((col("source_kind") == kind) & (col("row_no") > 1))
            .join(
                valid_files.selectExpr("file_path", "unlisted", *column_numbers),
                "file_path",
            )
            .selectExpr(
                "bigint(row_no) AS row_id", "file_path AS source_file", *field_exprs
            )
            .hint("rebalance", "source_file", "row_id")
        )


def scan_files(
    files: DataFrame, layouts: Mapping[str, FileLayout] = INBOX_LAYOUTS
) -> ScanResult:
    """Decode and materialize files of the kinds in ``layouts``, isolating errors per file."""
    csv_kinds = [
        kind for kind, layout in layouts.items() if ".csv" in layout.extensions
    ]
    sheets = {
        kind: layout.sheets for kind, layout in layouts.items() if kind not in csv_kinds
    }
    decoded = []
    if csv_kinds:
        lines = read_csv_lines(files.filter(col("source_kind").isin(csv_kinds)))
        decoded.append(
            parse_csv_records(lines.hint("rebalance", "file_path", "row_no"))
        )
    if sheets:
        workbooks = files.filter(col("source_kind").isin(list(sheets)))
        decoded.append(read_workbook_records(workbooks, sheets))
    records = keep(union_by_name(decoded), "records")

    csv_width = "if(cell_types IS NULL, array_size(cells), NULL)"
    has_extra_fields = f"max({csv_width}) > max({csv_width}) FILTER (WHERE row_no = 1)"
    aggregations = named(
        problem=f"coalesce(max(problem), if({has_extra_fields}, 'overlong_record', NULL))",
        headers="coalesce(max(cells) FILTER (WHERE row_no = 1), array())",
        has_cells="count(array_max(cells)) > 0",
    )
    summaries = records.groupBy("file_path", "source_kind").agg(*aggregations)
    if not fits_single_task(records):
        # Header matching is CPU-heavy, but its input is so small that Spark would use one task.
        summaries = summaries.repartition(
            get_shuffle_partitions(files.sparkSession), "file_path"
        )
    scanned_files = keep(summaries, "scanned_files")
    unreadable = scanned_files.filter("problem IS NOT NULL").select("file_path")
    return ScanResult(
        scanned_files, records.join(unreadable, "file_path", "left_anti"), layouts
    )


def _build_layout_fields_df(
    spark: SparkSession, layouts: Mapping[str, FileLayout]
) -> DataFrame:
    """Build a small lookup table of layout fields with normalized header names."""
    fields = [
        {
            "source_kind": kind,
            "field": field,
            "names": [names] if isinstance(names, str) else list(names),
            "optional": field in layout.optional,
            "by_prefix": field in layout.by_prefix,
            "by_suffix": layout.by_suffix,
        }
        for kind, layout in layouts.items()
        for field, names in layout.headers.items()
    ]
    fields_df = spark.createDataFrame(pa.Table.from_pylist(fields))
    return fields_df.withColumn(
        "names", transform("names", lambda name: cells.folded(name))
    )
