"""One record for each student, merged from the JSON and Hive files that mention them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions import hive_fields, hive_int, hive_text, json_field, json_is_object
from tallyflow.functions.json import accept_repeated_fields, parsed_json
from tallyflow.plans import sql_fragments as q
from tallyflow.plans.students import PARSE_HIVE_LINES_SQL
from tallyflow.session import read_table, run_folder

#: What the second field of each Hive file is.
AGES_FILE, SCORES_FILE = "student_infos.txt", "student_scores.txt"


def _mentions(rows: DataFrame, source: str, name: Column, age: Column, score: Column, complete: Column) -> DataFrame:
    """``(source, line_id, student, age, score)``; ``student`` is null where a line can't be used."""
    student = F.lower(F.trim(F.when(complete, name)))
    return rows.select(F.lit(source).alias("source"), "line_id", F.when(student != "", student).alias("student"),
                       age.cast("int").alias("age"), score.cast("bigint").alias("score"))


def student_mentions(scores: DataFrame, infos: DataFrame, hive: DataFrame) -> DataFrame:
    """Every line of the three inputs as ``(source, line_id, student, age, score)``.

    Names are the same student if they differ in case or in spaces around them only. ``student`` is null for
    lines to set aside: incomplete JSON objects, Hive lines without a separator, and lines without a name.
    Lines of other Hive files are left out.
    """
    none = F.lit(None)

    def json_lines(lines: DataFrame) -> DataFrame:
        return accept_repeated_fields(lines).select("line_id", parsed_json("json").alias("doc"))

    doc = F.col("doc")
    name, complete = json_field(doc, "name", "string"), json_is_object(doc)
    fields = hive_fields("line")
    parsed = hive.where(F.col("file_name").isin(AGES_FILE, SCORES_FILE)).select(
        "line_id", "file_name", hive_text(fields, 0).alias("name"), hive_int(fields, 1).alias("value"),
        F.col("line").contains("\x01").alias("separated"))
    return (_mentions(json_lines(scores), "student_scores", name, none, json_field(doc, "score", "bigint"), complete)
            .unionByName(_mentions(json_lines(infos), "student_infos", name, json_field(doc, "age", "int"), none, complete))
            .unionByName(_mentions(parsed, "hive_lines", F.col("name"), F.when(F.col("file_name") == AGES_FILE, F.col("value")),
                                   F.when(F.col("file_name") == SCORES_FILE, F.col("value")), F.col("separated"))))


def merged_students(mentions: DataFrame) -> DataFrame:
    """``(student, age, ages, scores, mean_score)``, one row per student.

    ``age`` is the one that most lines give, the higher of equally frequent ones; ``ages`` is the number of different
    ones. Equal scores all count. Without ages or scores the numbers are 0, ``age`` and ``mean_score`` null.
    """
    # Counting per age first leaves few rows of a student, however often they are mentioned.
    by_age = mentions.where("student is not null").groupBy("student", "age").agg(
        F.count(F.lit(1)).alias("times"), F.count("score").alias("scores"), F.sum(F.col("score").cast("decimal(20)")).alias("total"))
    merged = by_age.groupBy("student").agg(
        F.max(F.when(F.col("age").isNotNull(), F.struct("times", "age"))).alias("best"), F.count("age").alias("ages"),
        F.sum("scores").alias("scores"), F.sum("total").cast("double").alias("total"))
    return merged.select("student", "best.age", "ages", "scores",
                         F.when(F.col("scores") > 0, F.col("total") / F.col("scores")).alias("mean_score"))


def merge_student_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(student, age, ages, scores, mean_score)``: the students of all JSON and Hive files, one record each. Lines that
    can't be used are kept in a table ``set_aside`` with their source. Reads student_scores, student_infos, hive_lines
    from ``tables_dir``."""
    run = run_folder(spark, "merge-student-records")
    mentions = student_mentions(*(read_table(spark, tables_dir, name) for name in ("student_scores", "student_infos", "hive_lines")))
    mentions.where("student is null").select("source", "line_id").write.parquet(f"{run}/set_aside")
    return merged_students(mentions)


def _json_mentions(table: str, age: str, score: str) -> str:
    return f"SELECT {q.json_string('json', 'name')} AS name, {age} AS age, {score} AS score FROM {table}"


MERGE_STUDENT_RECORDS_SQL = f"""
WITH mentions AS (
  SELECT lower(trim(name, ' ')) AS student, age, score FROM (
    {_json_mentions('student_scores', 'NULL::INTEGER', q.json_integer('json', 'score', 'BIGINT'))}
    UNION ALL {_json_mentions('student_infos', q.json_integer('json', 'age', 'INTEGER'), 'NULL::BIGINT')}
    UNION ALL SELECT name, CASE WHEN parsed.file_name = '{AGES_FILE}' THEN value END,
                     CASE WHEN parsed.file_name = '{SCORES_FILE}' THEN value END
    FROM ({PARSE_HIVE_LINES_SQL}) parsed JOIN hive_lines USING (line_id)
    WHERE parsed.file_name IN ('{AGES_FILE}', '{SCORES_FILE}') AND contains(line, chr(1)))
  WHERE trim(name, ' ') <> ''),
ages AS (
  SELECT student, age, row_number() OVER (PARTITION BY student ORDER BY count(*) DESC, age DESC) AS place
  FROM mentions WHERE age IS NOT NULL GROUP BY student, age)
SELECT student, any_value(best.age) AS age, count(DISTINCT mentions.age)::BIGINT AS ages, count(score)::BIGINT AS scores,
       sum(score)::DOUBLE / nullif(count(score), 0) AS mean_score
FROM mentions LEFT JOIN (SELECT student, age FROM ages WHERE place = 1) best USING (student)
GROUP BY student
"""
