"""Reference queries for the corpus job logic that plain DuckDB SQL can express. Tests compare job output to them."""

from importlib.resources import files

TEXT_METRICS_SQL = (
    files(__package__).joinpath("sql", "text_measures.sql").read_text(encoding="utf-8")
)
MATCHING_URL_RULES_SQL = (
    files(__package__).joinpath("sql", "url_rules.sql").read_text(encoding="utf-8")
)
