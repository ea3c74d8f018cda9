"""Select and store the latest page for each URL from the fetch log."""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, lit, struct, when

from touchline.operators.newest import keep_latest_per_key
from touchline.operators.partitions import repartition_pages_if_enabled
from touchline.scratch import materialize, materialize_with_metrics, new_scratch_path
from touchline.sources.folders import read_parts, list_subfolders
from touchline.sources.tables import ROWS_PER_GROUP, SCHEMAS, read_table
from touchline.sources.versioned import ClusteredTable, VersionedTable, union_all

FETCH_ORDER = ("fetched_at", "page_id")


def get_latest_pages(fetches: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Return the latest fetch with non-null HTML for each `url`, optionally limited to `urls`.

    Empty and access-blocked pages count as HTML. Fetches are selected by ID alone, so HTML is never
    sorted, and it is not shuffled either if the IDs are few enough to broadcast.
    """
    successful_fetches = fetches.where("html IS NOT NULL").select("url", *FETCH_ORDER)
    latest = keep_latest_per_key(successful_fetches, ["url"], FETCH_ORDER)
    if urls is not None:
        latest = latest.join(urls.select("url").distinct(), "url", "left_semi")
    latest_ids = materialize(latest.select("page_id"), "current-ids")
    return repartition_pages_if_enabled(
        fetches.join(latest_ids, "page_id", "left_semi")
    )


class PageStore:
    """Stores the latest page for each `source` and `url`, upserted as fetches are merged in.

    Each source has its own folder, with pages bucketed by URL into `n_buckets`. Pages are shuffled
    only once, on write: merges compare IDs alone, and reads and joins move only the URL side to
    match the buckets. Counts come from a separate metadata ledger of all fetches, so merges are
    idempotent and safe to retry after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n_buckets: int | None = None,
        rows_per_group: int = ROWS_PER_GROUP,
    ):
        self.spark = spark
        self.path = path
        self._filing = (n_buckets, rows_per_group)
        self._ledger = VersionedTable(spark, f"{path}/ledger", ["source", "page_id"])

    def merge(self, fetches: DataFrame) -> None:
        """Upsert fetches, which must have a `source`. An older fetch never replaces a newer one.

        Extra columns, such as a league page's season, are stored with the page, as is `delivery`,
        a batch number that increases with every merge.
        """
        required_source_sql = (
            "coalesce(source, raise_error('every fetch needs a source')) AS source"
        )
        ledger_entries = fetches.selectExpr(
            required_source_sql, "url", *FETCH_ORDER, "html IS NULL AS failed"
        )
        successful_fetches = (
            self._ledger.merge(ledger_entries).where("NOT failed").drop("failed")
        )
        candidates = keep_latest_per_key(
            successful_fetches, ["source", "url"], FETCH_ORDER
        )
        candidates, sources = materialize_with_metrics(
            candidates, "offered-pages", "collect_set(source)"
        )
        for source in sources:
            source_filter = F.col("source") == source
            table = self._shelf(source)
            updates = candidates.where(source_filter)
            if table.exists():
                fetch_version = struct(*FETCH_ORDER)
                stored = table.join(updates.select("url")).select(
                    "url", fetch_version.alias("stored")
                )
                is_newer = F.col("stored").isNull() | (fetch_version > F.col("stored"))
                updates = materialize(
                    updates.join(stored, "url", "left").where(is_newer), "new-pages"
                )
            pages = fetches.where(source_filter).join(
                updates.select("page_id"), "page_id", "left_semi"
            )
            metadata_columns = {
                "n_chars": length("html"),
                "delivery": lit(table.next_number()),
            }
            table.merge(
                pages.withColumns(
                    {name: col.cast("bigint") for name, col in metadata_columns.items()}
                )
            )

    def exists(self) -> bool:
        """Return whether anything has been merged into the store."""
        return self._ledger.exists()

    def pages(self, source: str, urls: DataFrame | None = None) -> DataFrame:
        """Return one source's latest pages, optionally limited to those whose `url` is in `urls`.

        URLs without HTML are omitted. No other source's files are listed or read.
        """
        table = self._shelf(source)
        if not table.exists():
            page_schema = SCHEMAS.get(source, SCHEMAS["team_pages"])
            metadata_schema = "source string, n_chars bigint, delivery bigint"
            return read_parts(self.spark, f"{page_schema}, {metadata_schema}", [])
        return (
            table.read() if urls is None else table.join(urls.select("url").distinct())
        )

    def read(self) -> DataFrame:
        """Return one row per source and URL: its page, if any, with `n_fetches` and `n_null`."""
        aggregations = expr("count(*) AS n_fetches"), expr("count_if(failed) AS n_null")
        counts = (
            self._ledger.read().distinct().groupBy("source", "url").agg(*aggregations)
        )
        parts = [self.pages("").limit(0), counts.where("n_null = n_fetches")]
        for folder in list_subfolders(self.spark, self.path, "source=*"):
            source = unquote(folder.removeprefix("source="))
            if (table := self._shelf(source)).exists():
                source_counts = counts.where(F.col("source") == source).drop("source")
                parts.append(table.join(source_counts, "left"))
        return union_all(parts)

    def _shelf(self, source: str) -> ClusteredTable:
        folder = f"{self.path}/source={quote(source, safe='')}"
        return ClusteredTable(self.spark, folder, "url", *self._filing)


def compute_page_coverage(
    worklist: DataFrame, fetches: DataFrame, stale_hours: int = 720
) -> DataFrame:
    """Compare a worklist with the stored fetches and report coverage per URL.

    `state` is 'unlisted', 'never_fetched', 'no_html', 'stale' or 'fresh'. Age is measured from the
    latest fetch overall, so the result does not depend on when the job runs.
    """
    listed = worklist.selectExpr("url", "true AS listed")
    fetched = fetches.selectExpr(
        "url", "false AS listed", "if(html IS NOT NULL, fetched_at, NULL) AS html_at"
    )
    freshness_cutoff = fetches.selectExpr(
        f"max(fetched_at) - INTERVAL {stale_hours:d} HOURS"
    ).scalar()
    state = (
        when(F.col("n_listed") == 0, "unlisted")
        .when(F.col("n_fetches") == 0, "never_fetched")
        .when(F.col("last_html_at").isNull(), "no_html")
        .when(F.col("last_html_at") < freshness_cutoff, "stale")
        .otherwise("fresh")
    )
    return (
        listed.unionByName(fetched, allowMissingColumns=True)
        .where("url IS NOT NULL")
        .groupBy("url")
        .agg(
            expr("count_if(listed) AS n_listed"),
            expr("count_if(NOT listed) AS n_fetches"),
            expr("max(html_at) AS last_html_at"),
        )
        .withColumn("state", state)
    )


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a page store from all team and league fetches and summarize each URL in it."""
    team_fetches, league_fetches = (
        read_table(spark, data_dir, name).withColumn("source", lit(name))
        for name in ("team_pages", "league_pages")
    )
    store = PageStore(spark, new_scratch_path(spark, "page-store"))
    store.merge(team_fetches.unionByName(league_fetches, allowMissingColumns=True))
    output_columns = (
        "source",
        "url",
        "n_fetches",
        "n_null",
        "page_id",
        "fetched_at",
        "n_chars",
    )
    return store.read().select(*output_columns)


def manifest_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which team pages are missing, stale or not in the worklist, as a pre-run check."""
    worklist = read_table(spark, data_dir, "team_manifest")
    return compute_page_coverage(worklist, read_table(spark, data_dir, "team_pages"))
