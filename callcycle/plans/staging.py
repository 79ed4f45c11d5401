"""Stage landed extracts as typed tables, with a quarantine and file-level findings.

Every parsed row, including superseded duplicates, is stored with its deduplication status and
partitioned by month. An incremental run therefore parses only changed files, deduplicates only the
keys in their old or new contents, and rewrites only the partitions where a row was added, removed
or changed status. When a retained row is removed, the next row with the same key is promoted. The
result always matches a full refresh from the same files.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from callcycle.operators import ingest, parsing
from callcycle.operators.ingest import DEDUP_STATUS_COLUMNS, Source
from callcycle.plans.manifest import Manifest
from callcycle.provenance import find_changed_settings, code_version
from callcycle.quality import extracts
from callcycle.quality.findings import enforce, review
from callcycle.relational import (
    MONEY,
    ObservedMetrics,
    named,
    of_months,
    row_hash,
    union_by_name,
    with_known_months,
)
from callcycle.rules import DEFAULT_RULES, Rules
from callcycle.session import run_concurrently
from callcycle.sieve import sparse_join
from callcycle.sources.landing import FILE_KEY, Landing
from callcycle.storage.scratch import keep, materialize_compact
from callcycle.storage.versions import Version, VersionStore

# This module and its imports determine how landed rows are staged.
PARSER = "plans/staging.py"
# Partition value for footers, undated rows, and sources without months.
_NO_MONTH = "none"
_REJECT_REASONS = (*parsing.REJECT_REASONS, ingest.DUPLICATE_KEY)


@dataclass(frozen=True)
class StagingResult:
    """The staged data and metadata after a run.

    Attributes:
        actions: Number of files the run ``read``, ``reused``, ``dropped`` and ``ignored``.
        changed_settings: Which of ``layouts``, ``reader``, ``rules``, ``parser`` and ``sources``
            changed since the previous run. Any change triggers a full refresh.
    """

    version: Version
    actions: Mapping[str, int] = field(default_factory=dict)
    changed_settings: Collection[str] = ()

    def rows(self, source: Source) -> DataFrame:
        """Return all parsed rows of a source, with their deduplication status."""
        return self.version.read(f"rows/{source.table}")

    def accepted(self, source: Source) -> DataFrame:
        """Return a source's accepted, typed rows."""
        accepted = _filter_accepted(source, self.rows(source))
        return (
            with_known_months(accepted, self.digests(source))
            if source.has_months
            else accepted
        )

    def digests(self, source: Source) -> dict[str, str]:
        """Return a digest of the accepted rows for each month that has any."""
        return self.version.notes["digests"].get(source.table, {})

    def files(self) -> DataFrame:
        """Return the manifest: each file, its fingerprint and its action in the last update."""
        return self.version.read("files")

    def quarantine(self) -> DataFrame:
        """Return the rejected rows of all staged sources, with file, reason and raw cells."""
        return self.version.read("quarantine")

    def profile(self) -> DataFrame:
        """Return counts of rows read, dropped and kept for each plan, check-in and order file."""
        return self.version.read("profile")

    def findings(self) -> DataFrame:
        """Return all data quality findings, including those for rejected rows."""
        return _combine_findings(self.version.read("findings"), self.quarantine())

    def doubtful_files(self) -> DataFrame:
        """Return extracts that have a ``(1)`` copy and order files failing their control totals."""
        current_files = self.files().filter("verdict = 'current'").select(FILE_KEY)
        original_name_expr = (
            r"regexp_replace(source_file, r' \(1\)\.csv\z', '.csv') AS source_file"
        )
        copies = current_files.filter("endswith(source_file, ' (1).csv')")
        duplicated_files = current_files.join(
            copies.selectExpr("source_table", original_name_expr), FILE_KEY, "left_semi"
        )
        total_mismatches = self.version.read("findings").filter(
            "check = 'control_totals' AND severity = 'fatal' AND source_table = 'order_log'"
        )
        return duplicated_files.union(total_mismatches.select(FILE_KEY)).distinct()


def parse_sources(
    landing: Landing, sources: Iterable[Source], rules: Rules = DEFAULT_RULES
) -> dict[Source, DataFrame]:
    """Parse sources concurrently and materialize the results for reuse by downstream steps."""

    def parse(source: Source) -> tuple[Source, DataFrame]:
        return source, materialize_compact(source.parsed(landing, rules), source.table)

    return dict(
        run_concurrently(landing.spark, (partial(parse, source) for source in sources))
    )


def stage_sources(
    landing: Landing,
    folder: str,
    sources: Iterable[Source] = ingest.SOURCES,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    force: bool = False,
) -> StagingResult:
    """Sync the staging tables under ``folder`` with a landing zone in a single commit.

    Handles added, replaced and removed files, and writes nothing if there are no changes. By
    default, invalid rows are quarantined and findings are logged. In strict mode, either fails the
    job before anything is written, even if it comes from a previously staged file.

    Args:
        force: Parse every file, even those that haven't changed.
    """
    spark, sources, versions = (
        landing.spark,
        list(sources),
        VersionStore(landing.spark, folder),
    )
    settings = landing.settings() | {
        "rules": json.loads(rules.to_json()),
        "parser": code_version(PARSER),
        "sources": [source.table for source in sources],
    }
    previous = versions.latest()
    changed_settings = (
        find_changed_settings(previous.notes.get("built_with", {}), settings)
        if previous
        else []
    )
    if previous and not changed_settings and not force:
        base = StagingResult(previous)
        manifest = Manifest(landing, sources, base.files())
        if not manifest.touched:
            if strict:
                enforce(base.findings())
            return StagingResult(previous, manifest.actions)
        build_revision = partial(_build_revision, landing, rules, base, manifest)
        revisions = run_concurrently(
            spark, (partial(build_revision, source) for source in manifest.touched)
        )
    else:
        base = None
        build_manifest = partial(Manifest, landing, sources, None)
        parse = partial(parse_sources, landing, sources, rules)
        manifest, parsed = run_concurrently(spark, [build_manifest, parse])
        classified = ingest.with_row_status(
            {source: _with_month_partition(df) for source, df in parsed.items()}
        )
        revisions = [_SourceRevision(source, df) for source, df in classified.items()]

    update = _StagingUpdate(landing, rules, sources, base, manifest, revisions)
    if strict:
        update.enforce()
    with versions.new(built_with=settings, built_from=manifest.digest) as version:
        update.write(version)
    return StagingResult(version, manifest.actions, changed_settings)


def trace_withdrawn_rows(before: StagingResult, after: StagingResult) -> DataFrame:
    """Return events and orders from files dropped since ``before``, with their replacements.

    A row is ``replaced`` if another row with the same key is now accepted, otherwise ``removed``.
    """

    def trace_source(source: Source) -> DataFrame:
        value_expr = "order_total" if source is ingest.ORDERS else "NULL"
        current_files = after.files().filter(
            f"verdict = 'current' AND source_table = '{source.table}'"
        )
        previous_files = (
            before.files()
            .filter(f"source_table = '{source.table}'")
            .select("source_file")
        )
        dropped_files = keep(
            previous_files.join(current_files, "source_file", "left_anti"),
            "dropped_files",
        )
        withdrawn_rows = sparse_join(
            ingest.filter_retained_rows(before.rows(source)),
            dropped_files,
            ["source_file"],
            "semi",
        )
        withdrawn_rows = keep(withdrawn_rows, "lost_rows")
        replacement_columns = named(
            new_row_id="row_id", new_source_file="source_file", new_value=value_expr
        )
        accepted = ingest.filter_retained_rows(after.rows(source)).select(
            *source.key, *replacement_columns
        )
        replacements = sparse_join(accepted, withdrawn_rows, source.key, "semi")
        return withdrawn_rows.join(replacements, list(source.key), "left").selectExpr(
            f"'{source.table}' AS source_table",
            *("row_id", "source_file", "month"),
            "if(new_row_id IS NULL, 'removed', 'replaced') AS action",
            *("new_row_id", "new_source_file"),
            f"cast(coalesce(new_value, 0) - {value_expr} AS {MONEY}) AS value_change",
        )

    return union_by_name(map(trace_source, (ingest.CHECKINS, ingest.ORDERS)))


def compare_file_totals(before: StagingResult, after: StagingResult) -> DataFrame:
    """Compare accepted row counts and order values for each plan, check-in and order file."""
    combined = union_by_name(
        staged.accepted(source).selectExpr(
            "*", f"'{source.table}' source_table", f"'{side}' side"
        )
        for side, staged in {"old": before, "new": after}.items()
        for source in ingest.FEEDS
    )
    value_template = "cast(if(source_table = 'order_log', sum(if(side = '{}', order_total, 0)), NULL) AS {})"
    return combined.groupBy(*FILE_KEY).agg(
        *named(old_rows="count_if(side = 'old')", new_rows="count_if(side = 'new')"),
        *named(
            old_value=value_template.format("old", MONEY),
            new_value=value_template.format("new", MONEY),
        ),
    )


def quarantine_sources(
    landing: Landing, folder: str, rules: Rules = DEFAULT_RULES, strict: bool = False
) -> DataFrame:
    """Write and return the quarantine for all sources, without staging their valid rows.

    In strict mode, the job fails after the write if the quarantine is not empty.
    """
    rejected = ingest.get_rejected_rows(
        {source: source.parsed(landing, rules) for source in ingest.SOURCES}
    )
    with VersionStore(landing.spark, folder).new() as version:
        version.write("quarantine", ingest.with_raw_cells(rejected, landing.read))
    quarantine = StagingResult(version).quarantine()
    if strict:
        enforce(extracts.reject_findings(quarantine))
    return quarantine


@dataclass(frozen=True)
class _SourceRevision:
    """Replacement rows for some or all of a source's month partitions.

    Attributes:
        files: Files with a row that was added, removed or changed deduplication status.
        only_arrivals: True if all rows from unchanged files kept their deduplication status.
    """

    source: Source
    rows: DataFrame
    months: Collection[str] | None = None
    files: DataFrame | None = None
    only_arrivals: bool = False

    def of_its_files(self, df: DataFrame) -> DataFrame:
        """Filter the source's full table to rows from the affected files."""
        pruned = of_months(df, self.months) if self.only_arrivals else df
        if self.files is None:
            return pruned
        return pruned.join(self.files, "source_file", "left_semi").select(df.columns)


def _build_revision(
    landing: Landing,
    rules: Rules,
    base: StagingResult,
    manifest: Manifest,
    source: Source,
) -> _SourceRevision:
    """Parse a source's changed files and deduplicate their old and new keys against stored rows."""
    changed_files = manifest.differing(source)
    since = manifest.stored_since(source)

    def filter_files_to_read(raw: DataFrame) -> DataFrame:
        filtered = raw.join(
            changed_files.filter("action = 'read'"), "source_file", "left_semi"
        )
        return filtered.limit(0) if since is None else filtered

    raw = landing.read_for_parsing(source.table, filter_files_to_read, since or 0)
    parsed = ObservedMetrics(
        _with_month_partition(source.parse(raw, rules)), months="collect_set(month)"
    )
    new_rows = keep(parsed.rows, source.table)
    stored_rows = base.rows(source)
    previous_file_months = base.version.read("file_months").join(
        changed_files, FILE_KEY, "left_semi"
    )
    months = {
        *parsed.values()["months"],
        *previous_file_months.selectExpr("collect_set(month)").first()[0],
    }

    removed_rows = sparse_join(
        of_months(stored_rows, months), changed_files, ["source_file"], "semi"
    )
    affected_keys = keep(
        union_by_name([removed_rows, new_rows]).select(*source.key).distinct(),
        "touched_keys",
    )
    remaining_rows = sparse_join(stored_rows, changed_files, ["source_file"], "anti")
    rows_in_scope = (
        remaining_rows if source.key_spans_months else of_months(remaining_rows, months)
    )
    matching_rows = materialize_compact(
        sparse_join(rows_in_scope, affected_keys, source.key, "semi"), "rivals"
    )
    candidates = union_by_name(
        [
            new_rows,
            matching_rows.withColumn("before", struct(*DEDUP_STATUS_COLUMNS)).drop(
                *DEDUP_STATUS_COLUMNS
            ),
        ]
    )
    classified = ingest.with_row_status({source: candidates})[source]

    observed = ObservedMetrics(
        classified.filter(~col("before").eqNullSafe(struct(*DEDUP_STATUS_COLUMNS))),
        months="collect_set(month)",
        n_moved="count(before)",
    )
    changed_rows = materialize_compact(observed.rows, "changed_rows")
    metrics = observed.values()
    months.update(metrics["months"])
    reclassified_rows = changed_rows.filter("before IS NOT NULL")
    unchanged_rows = sparse_join(
        of_months(remaining_rows, months), reclassified_rows, ["row_id"], "anti"
    )
    affected_files = union_by_name(
        [changed_files, reclassified_rows.withColumn("source_table", lit(source.table))]
    )
    return _SourceRevision(
        source,
        union_by_name([unchanged_rows, changed_rows]).select(stored_rows.columns),
        months,
        materialize_compact(
            affected_files.select(FILE_KEY).distinct(), "affected_files"
        ),
        only_arrivals=not metrics["n_moved"],
    )


class _StagingUpdate:
    """Writes revised rows and the file-level tables derived from them.

    These tables are refreshed per file, so unaffected files are not profiled or validated again.
    The methods that build them take each source's full table, either pending or already written.
    """

    def __init__(
        self,
        landing: Landing,
        rules: Rules,
        sources: list[Source],
        base: StagingResult | None,
        manifest: Manifest,
        revisions: list[_SourceRevision],
    ):
        self._landing = landing
        self._rules = rules
        self._sources = sources
        self._base, self._manifest = base, manifest
        self._revisions = {revision.source: revision for revision in revisions}

    def enforce(self) -> None:
        source_rows = {source: self._rows_to_be(source) for source in self._sources}
        enforce(
            _combine_findings(
                self._findings(source_rows), self._quarantine(source_rows)
            )
        )

    def write(self, version: Version) -> None:
        staged = StagingResult(version)
        spark = version.spark
        writes = [
            partial(self._write_rows, version, source) for source in self._sources
        ]
        writes.append(partial(version.write, "files", self._manifest.files))
        source_rows = dict(zip(self._sources, run_concurrently(spark, writes)))
        writes = [
            self._write_findings,
            self._write_quarantine,
            self._write_profile,
            self._write_file_months,
        ]
        run_concurrently(
            spark, (partial(write, version, source_rows) for write in writes)
        )
        version.notes["findings"] = review(staged.findings(), strict=False)

    def _rows_to_be(self, source: Source) -> DataFrame:
        if source not in self._revisions:
            return self._base.rows(source)
        revision = self._revisions[source]
        if not self._base:
            return revision.rows
        unchanged_rows = self._base.rows(source).filter(
            ~col("month").isin(sorted(revision.months))
        )
        return union_by_name([revision.rows, unchanged_rows])

    def _write_rows(self, version: Version, source: Source) -> DataFrame:
        name = f"rows/{source.table}"
        revision = self._revisions.get(source)
        if revision:
            version.write(name, revision.rows, ["month"])
        if self._base:
            unchanged_months = self._base.version.folders(name).keys() - (
                revision.months if revision else ()
            )
            version.carry_over(name, self._base.version, unchanged_months)
        return version.read(name)

    def _write_file_months(
        self, version: Version, source_rows: extracts.ParsedSources
    ) -> None:
        version.write("file_months", self._file_months(source_rows))
        digest_sums = (
            version.read("file_months")
            .dropna()
            .groupBy("source_table", "month")
            .sum("digest")
        )
        digests = version.notes["digests"] = {}
        for table, month, digest in digest_sums.collect():
            digests.setdefault(table, {})[month] = str(digest)

    def _write_findings(
        self, version: Version, source_rows: extracts.ParsedSources
    ) -> None:
        version.write("findings", self._findings(source_rows))

    def _write_quarantine(
        self, version: Version, source_rows: extracts.ParsedSources
    ) -> None:
        count_exprs = {
            f"{table} {reason}": f"count_if(source_table = '{table}' AND reason = '{reason}')"
            for table in (source.table for source in self._sources)
            for reason in _REJECT_REASONS
        }
        observed = ObservedMetrics(self._quarantine(source_rows), **count_exprs)
        version.write("quarantine", observed.rows)
        version.notes["rejected"] = [
            [*metric.split(), n] for metric, n in observed.values().items() if n
        ]

    def _write_profile(
        self, version: Version, source_rows: extracts.ParsedSources
    ) -> None:
        if set(ingest.FEEDS) & set(self._sources):
            feeds = {
                s: df
                for s, df in self._of_affected_files(source_rows).items()
                if s in ingest.FEEDS
            }
            updates = (
                [extracts.profile_files(*_as_parsed_and_accepted(feeds))]
                if feeds
                else []
            )
            version.write("profile", self._renewed("profile", updates))

    def _file_months(self, source_rows: extracts.ParsedSources) -> DataFrame:
        """Return the data row count and a digest of the accepted rows per file and month."""

        def hash_rows(source: Source, df: DataFrame) -> DataFrame:
            include_in_digest = (
                expr(ingest.IS_RETAINED) if source.has_months else lit(False)
            )
            digest = when(
                include_in_digest, row_hash(df.drop(*DEDUP_STATUS_COLUMNS).columns)
            )
            extra_columns = named(source_table=lit(source.table), digest=digest)
            return df.select("source_file", "month", "outcome", *extra_columns)

        hashes = union_by_name(
            hash_rows(*entry) for entry in self._of_affected_files(source_rows).items()
        )
        agg_exprs = named(
            n_rows=f"count_if(outcome != '{parsing.FOOTER}')", digest="sum(digest)"
        )
        return self._renewed(
            "file_months", [hashes.groupBy(*FILE_KEY, "month").agg(*agg_exprs)]
        )

    def _findings(self, source_rows: extracts.ParsedSources) -> DataFrame:
        affected, _ = _as_parsed_and_accepted(self._of_affected_files(source_rows))
        file_months = self._file_months(source_rows).filter(f"month != '{_NO_MONTH}'")
        check_results = [
            extracts.snapshot_findings(
                self._manifest.files.select(*FILE_KEY, "verdict")
            ),
            *extracts.findings_within_files(affected, self._rules),
            *extracts.findings_across_files(
                *_as_parsed_and_accepted(source_rows), file_months
            ),
        ]
        findings = union_by_name(
            [*check_results, self._manifest.files.select(FILE_KEY).limit(0)]
        )
        return self._renewed("findings", [findings])

    def _quarantine(self, source_rows: extracts.ParsedSources) -> DataFrame:
        since = {
            source.table: self._manifest.stored_since(source) or 0
            for source, revision in self._revisions.items()
            if revision.only_arrivals
        }
        rejected = ingest.filter_rejected(self._of_affected_files(source_rows))
        quarantined = ingest.with_raw_cells(
            rejected, lambda t: self._landing.read(t, since.get(t, 0))
        )
        return self._renewed("quarantine", [quarantined])

    def _of_affected_files(
        self, source_rows: extracts.ParsedSources
    ) -> dict[Source, DataFrame]:
        return {
            s: revision.of_its_files(source_rows[s])
            for s, revision in self._revisions.items()
        }

    def _renewed(self, name: str, updates: list[DataFrame]) -> DataFrame:
        """Union the updates with the previous version's rows for unaffected files."""
        if not self._base:
            return union_by_name(updates)
        previous_rows = self._base.version.read(name).filter("source_file IS NOT NULL")
        affected_files = union_by_name(
            revision.files for revision in self._revisions.values()
        )
        unaffected_rows = previous_rows.join(affected_files, FILE_KEY, "left_anti")
        return union_by_name([unaffected_rows, *updates]).select(previous_rows.columns)


def _with_month_partition(parsed: DataFrame) -> DataFrame:
    """Set the ``month`` partition column, defaulting to ``_NO_MONTH`` if it is null or missing."""
    month = ["month"] if "month" in parsed.columns else []
    return parsed.withColumn("month", coalesce(*month, lit(_NO_MONTH)))


def _filter_accepted(source: Source, df: DataFrame) -> DataFrame:
    return source.standing(df if source.has_months else df.drop("month"))


def _as_parsed_and_accepted(
    stored: extracts.ParsedSources,
) -> tuple[extracts.ParsedSources, extracts.ParsedSources]:
    month = expr(f"nullif(month, '{_NO_MONTH}')")
    parsed = {source: df.withColumn("month", month) for source, df in stored.items()}
    return parsed, {
        source: _filter_accepted(source, df) for source, df in stored.items()
    }


def _combine_findings(file_findings: DataFrame, quarantine: DataFrame) -> DataFrame:
    return union_by_name(
        [extracts.reject_findings(quarantine), file_findings.drop(*FILE_KEY)]
    )
