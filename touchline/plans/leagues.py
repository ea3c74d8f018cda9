"""Extract standings and the team worklist from league pages."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    get,
    lit,
    posexplode,
    reverse,
    struct,
    transform,
    when,
)

from touchline.errors import RowCountMismatchError
from touchline.functions.parsing import drop_plus_sign
from touchline.functions.teams import (
    DEFAULT_BASE_URL,
    SQUADS_PATH,
    extract_team_id,
    build_team_url,
)
from touchline.operators.column_dictionary import ColumnDictionary, present_cells
from touchline.operators.extract import extract_marked_cells, first_links, parse_pages
from touchline.operators.grids import (
    clean_rows,
    project_grids,
    explode_column_runs,
    fill_tags,
    evaluate_once,
    tagged_names,
    with_row_counts,
)
from touchline.operators.locate import locate_tables
from touchline.operators.numbering import add_row_numbers
from touchline.plans.datasets import STANDINGS_FIELDS, standings_spec
from touchline.plans.page_store import get_latest_pages
from touchline.scratch import materialize, new_scratch_path
from touchline.sources.csv_folder import write_csv
from touchline.sources.publication import Publication
from touchline.sources.stacked_csv import output_name, write_with_wide
from touchline.sources.tables import read_pages, read_table
from touchline.sources.worklist import write_worklist

log = logging.getLogger(__name__)

# The HTML attribute name and value that identify a team cell on the site.
_MARK, _TEAM = "data-stat", "team"


def _with_anchors(pages: DataFrame) -> DataFrame:
    return pages.withColumn(
        "anchors", evaluate_once(first_links(_TEAM, SQUADS_PATH))
    ).drop("marked_cells")


def with_team_anchors(pages: DataFrame) -> DataFrame:
    """Replace `html` with `anchors`: the first team link in each team cell on the page."""
    return _with_anchors(extract_marked_cells(pages, _MARK))


def parse_league_pages(fetches: DataFrame) -> DataFrame:
    """Parse each league's latest page once, keeping its team `anchors` and its standings grid."""
    parsed = _with_anchors(parse_pages(get_latest_pages(fetches), mark=_MARK))
    return materialize(
        with_row_counts(locate_tables(parsed, standings_spec())), "league-pages"
    )


def extract_team_links(parsed: DataFrame) -> DataFrame:
    """Return each team cell's first team link, flagged `valid` if it has both a name and an id."""
    return (
        parsed.select("*", posexplode("anchors").alias("cell_pos", "anchor"))
        .select("*", "anchor.*", extract_team_id("anchor.href").alias("team_id"))
        .withColumn("valid", expr("team_id IS NOT NULL AND link_text != ''"))
        .drop("anchors", "anchor")
    )


def build_team_id_lookup(parsed: DataFrame) -> DataFrame:
    """Map each team name on a page to the id of its last valid link and the position of its first."""
    return (
        extract_team_links(parsed)
        .where("valid")
        .groupBy("page_id", "season", col("link_text").alias("team_name"))
        .agg(
            expr("max_by(team_id, cell_pos) AS team_id"),
            expr("min(cell_pos) AS first_pos"),
            expr("bigint(size(collect_set(team_id))) AS n_ids"),
        )
    )


def _with_links(parsed: DataFrame) -> DataFrame:
    """Replace `anchors` with `links`: the name and id of each valid team link, in reverse order."""

    def parse_link(anchor: Column) -> Column:
        return struct(
            anchor["link_text"].alias("name"),
            extract_team_id(anchor["href"]).alias("id"),
        )

    valid_links = F.filter(
        transform("anchors", parse_link), lambda link: link["id"].isNotNull()
    )
    return parsed.withColumn("links", evaluate_once(reverse(valid_links))).drop(
        "anchors"
    )


def _lookup_team_id(squad: Column) -> Column:
    return get(F.filter("links", lambda link: link["name"] == squad), 0)["id"]


def extract_standings(parsed: DataFrame) -> DataFrame:
    """Return typed standings rows, with team ids looked up by name from links on the same page.

    Statistics are copied from the page and never recomputed.
    """
    standings_columns = [field.name for field in STANDINGS_FIELDS]
    team_id = _lookup_team_id(col("squad")).alias("team_id")
    return project_grids(_with_links(parsed), STANDINGS_FIELDS).select(
        "page_id",
        "row_pos",
        "comp_id",
        "season",
        *standings_columns,
        team_id,
        "fetched_at",
    )


def build_worklist(parsed: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """List every linked team with the URL of its season page, in page and link order."""
    return add_row_numbers(
        build_team_id_lookup(parsed), ["page_id", "first_pos"], "team_seq"
    ).select(
        "team_seq",
        "page_id",
        "season",
        "team_name",
        "team_id",
        build_team_url("team_id", "season", "team_name", base_url).alias("url"),
    )


def find_teams(fetches: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Build the worklist directly from league fetches, without parsing their tables."""
    return build_worklist(with_team_anchors(get_latest_pages(fetches)), base_url)


def write_standings(
    parsed: DataFrame,
    publication: Publication,
    page_tags: Sequence[str] = ("comp_id", "season", "page_id"),
) -> DataFrame:
    """Stage `standings` and `standings_failed` as CSV and return the aligned grid rows.

    The standings contain the union of all pages' columns, `team_id` for pages with a Squad column,
    and the `page_tags`.
    """
    observation = Observation()
    pages = parsed.select("page_id", "url", "status", "detail", "n_rows")
    pages = pages.observe(observation, expr("coalesce(sum(n_rows), 0) AS n_rows")).drop(
        "n_rows"
    )
    write_csv(pages.where("status != 'ok'"), publication.stage("standings_failed"))
    n_expected = observation.get["n_rows"]
    has_squad = array_contains("names", "Squad")
    names = when(has_squad, tagged_names(["team_id", *page_tags]))
    grids = parsed.where("n_rows > 0").withColumns(
        {
            "dataset": output_name(lit(n_expected)),
            "names": names.otherwise(tagged_names(page_tags)),
            "squad_slot": expr("int(array_position(names, 'Squad')) - 1"),
        }
    )
    columns = ColumnDictionary(grids, "page_id")
    rows = clean_rows(_with_links(columns.align(grids)))
    existing_id = expr("get(cells, int(array_position(names, 'team_id')) - 1)")
    team_id = when(has_squad, _lookup_team_id(get("cells", "squad_slot"))).otherwise(
        existing_id
    )
    rows = rows.withColumn("team_id", evaluate_once(team_id))
    rows = rows.withColumn("cells", transform("cells", drop_plus_sign))
    rows = fill_tags(rows, ["team_id", *page_tags])
    n_written = write_with_wide(rows, columns, "standings", publication)
    if n_written != n_expected:
        raise RowCountMismatchError(
            f"wrote {n_written} rows of standings, but the pages have {n_expected}"
        )
    log.info("Wrote %d rows of standings, and the list of pages without any", n_written)
    return rows


def export_standings(fetches: DataFrame, output_dir: str) -> DataFrame:
    """Publish the standings from each league's latest page. Failed pages do not stop the run."""
    parsed = parse_league_pages(fetches)
    with Publication(parsed.sparkSession, output_dir) as publication:
        write_standings(parsed, publication)
    return extract_standings(parsed).drop("fetched_at")


def export_worklist(
    fetches: DataFrame, output_dir: str, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """Publish the teams from each league's latest page as the CSV `worklist` under `output_dir`."""
    worklist = find_teams(fetches, base_url)
    with Publication(worklist.sparkSession, output_dir) as publication:
        write_worklist(worklist, publication.stage("worklist"))
    return worklist


def team_cell_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link, link text and team id from every team cell of every league fetch."""
    links = extract_team_links(
        with_team_anchors(read_pages(spark, data_dir, "league_pages"))
    )
    return links.select("page_id", "cell_pos", "href", "link_text", "team_id", "valid")


def league_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each team name on each league's latest page to one id."""
    pages = get_latest_pages(read_table(spark, data_dir, "league_pages"))
    return build_team_id_lookup(with_team_anchors(pages)).drop("season")


def league_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed standings of all leagues, with team ids."""
    fetches = read_table(spark, data_dir, "league_pages")
    return export_standings(fetches, new_scratch_path(spark, "standings"))


def standings_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the standings with their source columns and no page tags; return one row per cell."""
    parsed = parse_league_pages(read_table(spark, data_dir, "league_pages"))
    with Publication(spark, new_scratch_path(spark, "standings")) as publication:
        rows = write_standings(parsed, publication, page_tags=())
    row_key = ("page_id", "row_pos")
    league_key = ("comp_id", "season")
    cells = present_cells(
        rows.select(*row_key, *league_key, "names", "cells", "layout")
    )
    return explode_column_runs(cells, "col_order").selectExpr(
        *row_key, "int(col_order) AS col_order", *league_key, "column_name", "cell"
    )


def team_manifest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the worklist of all teams linked from league pages."""
    fetches = read_table(spark, data_dir, "league_pages")
    return export_worklist(fetches, new_scratch_path(spark, "worklist"))
