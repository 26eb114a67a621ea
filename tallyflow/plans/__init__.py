"""Batch jobs. Each module holds DataFrame-level functions, loaders that take a tables folder, and
DuckDB reference SQL (``*_SQL`` constants) stating what each job returns."""
