"""Student jobs over JSON records and Hive text files: parsing, thresholds, name lists and joins.

JSON fields count only with their JSON type: ``name`` must be a JSON string and ``score``/``age``
JSON integers; anything else (quoted numbers, fractions, booleans, objects) gives null. A line that
is not a complete JSON object is malformed. Names compare exactly: case and spaces matter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions import hive_fields, hive_int, hive_text, json_field, json_is_object
from tallyflow.functions.json import accept_repeated_fields, json_columns, parsed_json, schema_fields
from tallyflow.operators import filter_at_least, filter_in, inner_join, semi_join
from tallyflow.plans import sql_fragments as q
from tallyflow.plans.scores import quarantine
from tallyflow.session import read_table, run_folder
from tallyflow.sources import catalog
from tallyflow.sources.files import read_json_lines, read_text, write_json_lines

# Declared schemas of the JSON records: fields outside them are ignored.
SCORE_RECORD_SCHEMA = "name STRING, score BIGINT"
INFO_RECORD_SCHEMA = "name STRING, age INT"
ENRICH_SCORE_SCHEMA = "name STRING, score INT"

# Names looked up by default by the name-list filter.
DEFAULT_NAMES = ["Lena Kakalo", "Mirek Lokalo", "Aya Mikalo", "Noor O'Pekalo", ""]

GOOD_SCORE = 80


def parse_student_scores_json(records: DataFrame, column: str = "json") -> tuple[DataFrame, DataFrame]:
    """Split JSON score lines into ``(line_id, name, score)`` records and malformed lines.

    Returns the well-formed records and the malformed ``(line_id, json)`` lines to set aside.
    """
    v = parsed_json(column)
    with_doc = accept_repeated_fields(records).select("line_id", column, v.alias("_doc"))
    fields = schema_fields(SCORE_RECORD_SCHEMA)
    good = with_doc.where(json_is_object(F.col("_doc"))).select(
        "line_id", *[json_field(F.col("_doc"), name, t).alias(name) for name, t in fields.items()])
    bad = with_doc.where(~json_is_object(F.col("_doc"))).select("line_id", column)
    return good, bad


def parse_student_infos_json(records: DataFrame, column: str = "json") -> DataFrame:
    """``(line_id, name, age)`` for every line; fields are null where the JSON does not supply them."""
    return accept_repeated_fields(records).select("line_id", *json_columns(column, INFO_RECORD_SCHEMA))


def infer_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines read with the schema inferred from all records (malformed lines show up in
    ``_corrupt_record``)."""
    return read_json_lines(spark, path)


def scores_at_least(scores: DataFrame, threshold: int = GOOD_SCORE) -> DataFrame:
    """Score records with ``score >= threshold``; null scores never pass."""
    return filter_at_least(scores, "score", threshold)


def students_in_name_list(scores: DataFrame, names: Iterable[str] = DEFAULT_NAMES) -> DataFrame:
    """Score records whose name equals an entry of ``names`` exactly."""
    return filter_in(scores, "name", names)


def good_names(scores: DataFrame, threshold: int = GOOD_SCORE) -> DataFrame:
    """Distinct non-null names with at least one score of ``threshold`` or more."""
    return scores_at_least(scores, threshold).where(F.col("name").isNotNull()).select("name").distinct()


def infos_of_good_students(scores: DataFrame, infos: DataFrame, threshold: int = GOOD_SCORE) -> DataFrame:
    """Info rows ``(line_id, name, age)`` of students with a good score, each row once."""
    return semi_join(infos.where(F.col("name").isNotNull()), good_names(scores, threshold), "name") \
        .select("line_id", "name", "age")


def qualify_and_enrich(scores: DataFrame, infos: DataFrame, threshold: int = GOOD_SCORE) -> DataFrame:
    """``(name, score, age)`` for every pair of a qualifying score record and an info record of the
    same name; repeated names multiply rows and a null age still matches."""
    qualifying = scores_at_least(scores.where(F.col("name").isNotNull()), threshold).select("name", "score")
    return inner_join(qualifying, infos.select("name", "age"), "name").select("name", "score", "age")


def qualify_and_enrich_json(spark: SparkSession, scores_json: DataFrame, infos_json: DataFrame,
                            output: str, threshold: int = GOOD_SCORE) -> DataFrame:
    """Parse score and info JSON strings with declared types, keep scores of at least ``threshold``,
    add each student's age, and write the result as JSON Lines to ``output``, replacing earlier
    output. Returns the written rows read back with their declared schema."""
    scores = accept_repeated_fields(scores_json).select(*json_columns("json", ENRICH_SCORE_SCHEMA))
    infos = infos_json.select(*json_columns("json", INFO_RECORD_SCHEMA))
    write_json_lines(qualify_and_enrich(scores, infos, threshold), output, mode="overwrite")
    return read_json_lines(spark, output, "name string, score int, age int")


def parse_hive_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(line_id, file_name, name, value)`` from Hive default text lines."""
    fields = hive_fields(line)
    return lines.select("line_id", "file_name", hive_text(fields, 0).alias("name"),
                        hive_int(fields, 1).alias("value"))


def load_hive_text(spark: SparkSession, path: str, value_name: str) -> DataFrame:
    """Read a Hive text file (``name\\x01value``) into ``(name, <value_name>)``."""
    fields = hive_fields("value")
    return read_text(spark, path).select(hive_text(fields, 0).alias("name"),
                                         hive_int(fields, 1).alias(value_name))


def qualify_and_enrich_tables(spark: SparkSession, infos_path: str, scores_path: str, database: str,
                              database_location: str | None = None,
                              threshold: int = GOOD_SCORE) -> DataFrame:
    """Load two Hive text files into freshly recreated catalog tables, join them for scores of at
    least ``threshold`` and save the result as table ``good_student_infos``, replacing it.

    Returns ``(name, age, score)`` read back from the saved table by name.
    """
    catalog.ensure_database(spark, database, database_location)
    infos_table = catalog.recreate_table(spark, database, "student_infos", "name STRING, age INT")
    scores_table = catalog.recreate_table(spark, database, "student_scores", "name STRING, score INT")
    catalog.load_into_table(load_hive_text(spark, infos_path, "age"), infos_table)
    catalog.load_into_table(load_hive_text(spark, scores_path, "score"), scores_table)
    joined = spark.sql(
        f"SELECT i.name, i.age, s.score FROM {infos_table} i JOIN {scores_table} s ON i.name = s.name "
        f"WHERE s.score >= :threshold", args={"threshold": threshold})
    return catalog.save_table(joined, database, "good_student_infos")


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = parse_student_scores_json(read_table(spark, tables_dir, "student_scores"))
    return good


def _infos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_student_infos_json(read_table(spark, tables_dir, "student_infos"))


def parse_student_scores_json_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split JSON score lines into ``(line_id, name, score)`` records and malformed lines. Reads
    student_scores from ``tables_dir``.
    """
    good, bad = parse_student_scores_json(read_table(spark, tables_dir, "student_scores"))
    quarantine(bad, run_folder(spark, "malformed-student-scores"))
    return good


def parse_student_infos_json_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, name, age)`` for every line; fields are null where the JSON does not supply them.
    Reads student_infos from ``tables_dir``.
    """
    return _infos(spark, tables_dir)


def scores_at_least_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score records with ``score >= threshold``; null scores never pass. Reads student_scores from
    ``tables_dir``.
    """
    return scores_at_least(_scores(spark, tables_dir))


def students_in_name_list_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score records whose name equals an entry of ``names`` exactly. Reads student_scores from
    ``tables_dir``.
    """
    return students_in_name_list(_scores(spark, tables_dir))


def infos_of_good_students_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Info rows ``(line_id, name, age)`` of students with a good score, each row once. Reads
    student_infos, student_scores from ``tables_dir``.
    """
    return infos_of_good_students(_scores(spark, tables_dir), _infos(spark, tables_dir))


def qualify_and_enrich_json_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse score and info JSON strings with declared types, keep scores of at least ``threshold``,
    add each student's age, and write the result as JSON Lines to ``output``, replacing earlier
    output. Returns the written rows read back with their declared schema. Reads student_infos,
    student_scores from ``tables_dir``.
    """
    return qualify_and_enrich_json(spark, read_table(spark, tables_dir, "student_scores"),
                                   read_table(spark, tables_dir, "student_infos"),
                                   run_folder(spark, "good-students-json"))


def parse_hive_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, file_name, name, value)`` from Hive default text lines. Reads hive_lines from
    ``tables_dir``.
    """
    return parse_hive_lines(read_table(spark, tables_dir, "hive_lines"))


_SCORES = f"""
SELECT line_id, {q.json_string('json', 'name')} AS name, {q.json_integer('json', 'score', 'BIGINT')} AS score
FROM student_scores WHERE {q.json_object('json')}
"""

_INFOS = f"""
SELECT line_id, {q.json_string('json', 'name')} AS name, {q.json_integer('json', 'age', 'INTEGER')} AS age
FROM student_infos
"""

PARSE_STUDENT_SCORES_JSON_SQL = _SCORES

PARSE_STUDENT_INFOS_JSON_SQL = _INFOS

SCORES_AT_LEAST_SQL = f"SELECT * FROM ({_SCORES}) WHERE score >= 80"

STUDENTS_IN_NAME_LIST_SQL = f"""
SELECT * FROM ({_SCORES})
WHERE name IN ('Lena Kakalo', 'Mirek Lokalo', 'Aya Mikalo', 'Noor O''Pekalo', '')
"""

INFOS_OF_GOOD_STUDENTS_SQL = f"""
SELECT i.line_id, i.name, i.age FROM ({_INFOS}) i
WHERE i.name IS NOT NULL
  AND EXISTS (SELECT 1 FROM ({_SCORES}) s WHERE s.name = i.name AND s.score >= 80)
"""

QUALIFY_AND_ENRICH_JSON_SQL = f"""
SELECT s.name, s.score::INTEGER AS score, i.age
FROM (SELECT {q.json_string('json', 'name')} AS name, {q.json_integer('json', 'score', 'INTEGER')} AS score
      FROM student_scores) s
JOIN ({_INFOS}) i ON s.name = i.name
WHERE s.score >= 80
"""

_HIVE_FIELDS = "string_split(line, chr(1))"

PARSE_HIVE_LINES_SQL = f"""
SELECT line_id, file_name,
       CASE WHEN {_HIVE_FIELDS}[1] = '\\N' THEN NULL ELSE {_HIVE_FIELDS}[1] END AS name,
       {q.strict_int(f"CASE WHEN {_HIVE_FIELDS}[2] = '\\N' THEN NULL ELSE {_HIVE_FIELDS}[2] END")} AS value
FROM hive_lines
"""

QUALIFY_AND_ENRICH_TABLES_SQL = f"""
SELECT i.name, i.value AS age, s.value AS score
FROM ({PARSE_HIVE_LINES_SQL}) i JOIN ({PARSE_HIVE_LINES_SQL}) s ON i.name = s.name
WHERE i.file_name = 'student_infos.txt' AND s.file_name = 'student_scores.txt' AND s.value >= 80
"""
