"""DataFrame operators: relational building blocks, ranking, sketches and size-checked broadcast."""

from tallyflow.operators.ranking import (
    number_rows,
    sort_by_measure,
    top_k,
    top_n_per_group,
    top_values_per_group,
)
from tallyflow.operators.relational import (
    apply_schema,
    cached,
    count_by_key,
    exclude_flagged,
    explode_tokens,
    filter_at_least,
    filter_in,
    flagged_keys,
    from_collection,
    group_values,
    inner_join,
    join_tables,
    key_by,
    left_join,
    lookup,
    map_column,
    mark_flagged,
    observed_total,
    parse_fields,
    preview,
    project,
    release,
    semi_join,
    sql_over_views,
    total,
    union_all,
    value_counts,
)

__all__ = [
    "apply_schema", "cached", "count_by_key", "exclude_flagged", "explode_tokens",
    "join_tables", "parse_fields", "preview", "sql_over_views",
    "filter_at_least", "filter_in", "flagged_keys", "from_collection", "group_values",
    "inner_join", "key_by", "left_join", "lookup", "map_column", "mark_flagged", "number_rows",
    "observed_total", "project", "release", "semi_join", "sort_by_measure",
    "top_k", "top_n_per_group", "top_values_per_group", "total", "union_all", "value_counts",
]
