"""Column expressions for team IDs and team page URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, regexp_extract, replace

from touchline.functions.parsing import is_full_match

DEFAULT_BASE_URL = "https://stats.example.com"
SQUADS_PATH = "/en/squads"
TEAM_ID_PATTERN = "[0-9a-f]{8}"


def is_team_id(text: Column) -> Column:
    """Check whether `text` is exactly eight lowercase hex digits; false for null."""
    return text.isNotNull() & is_full_match(text, TEAM_ID_PATTERN)


def extract_team_id(href: Column | str) -> Column:
    """Extract the team ID from a team page link, or null if there is none."""
    return nullif(
        regexp_extract(href, f"{SQUADS_PATH}/({TEAM_ID_PATTERN})/", 1), lit("")
    )


def extract_season(url: Column | str) -> Column:
    """Extract the first path segment of the form 2024-2025, or null if there is none."""
    return nullif(regexp_extract(url, "/([0-9]{4}-[0-9]{4})/", 1), lit(""))


def slugify(team_name: Column | str) -> Column:
    """Replace spaces with hyphens. The site keeps case, accents and punctuation unescaped."""
    return replace(team_name, lit(" "), lit("-"))


def build_team_path(team_id: Column | str) -> Column:
    """Build the path prefix shared by all of a team's URLs."""
    return concat(lit(f"{SQUADS_PATH}/"), team_id, lit("/"))


def build_team_url(
    team_id: Column | str,
    season: Column | str,
    team_name: Column | str,
    base_url: str = DEFAULT_BASE_URL,
) -> Column:
    """Build the URL of a team's page for one season, or null if any component is null."""
    page_path = concat(season, lit("/"), slugify(team_name), lit("-Stats"))
    return concat(lit(base_url.rstrip("/")), build_team_path(team_id), page_path)
