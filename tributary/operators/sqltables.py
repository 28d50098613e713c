"""Tables read and written by logged SQL statements, without a SQL parser.

Statement texts repeat heavily (scheduled queries), so each distinct text is
scanned once and the result joined back to the log.  Comments and literals are
blanked, scripts split on ';', and every parenthesis is cut out of the text
around it.  What is left are flat pieces in which a comma within a FROM clause
always separates two tables.  Reads are the names in FROM clauses and after the
USING of MERGE and DELETE; writes are the targets of INSERT, MERGE, UPDATE,
DELETE, SELECT .. INTO and CREATE .. AS.  CTE names are not tables, in any case
of letters.  Bare names take the default schema.  A WITH clause whose name is not
followed by AS, and parentheses that do not match, are errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers keep names whole and the patterns linear.
PART = r"[`\"\w$\-]++"
NAME = PART + r"(?:\s*+\.\s*+" + PART + ")*+"
#: Stands where a parenthesis was.
CUT = "[]"
CUT_PATTERN = r"\[\]"

HIDDEN = r"(?s)/\*.*?\*/|--[^\n]*+|(')(?:[^']++|'')*+(')"
NOT_A_CLAUSE = r"(?i)\bDISTINCT\s+FROM\b"
CLAUSE_END = (r"\b(?:WHERE|GROUP|ORDER|HAVING|LIMIT|OFFSET|FETCH|UNION|INTERSECT|EXCEPT|WINDOW|QUALIFY|SELECT|VALUES|SET|"
              r"RETURNING|INSERT|INTO|WHEN|CLUSTER|DISTRIBUTE|SORT|FOR)\b")
FROM_CLAUSE = r"(?is)(?:\bFROM|^\s*(?:WITH\b.*?)?\b(?:MERGE|DELETE)\b.*?\bUSING)\b(.*?)(?=" + CLAUSE_END + "|$)"
BETWEEN_TABLES = r"(?i),|\bJOIN\b"
#: A name followed by a parenthesis is a function, such as UNNEST.
TABLE = r"(?i)^\s*(?:ONLY\s+)?(" + NAME + r")(?!\s*" + CUT_PATTERN + ")"
TARGET = (r"(?is)(?:\bINTO\s+(?:TABLE\s+)?|\bOVERWRITE\s+(?:TABLE\s+)?(?!INTO\b|TABLE\b)|\bUPDATE\s+(?=" + NAME + r"(?:\s+(?:AS\s+)?\w+)?\s+SET\b)|"
          r"\bCREATE\s+(?:OR\s+REPLACE\s+)?(?:\w+\s+)?(?:TABLE|VIEW)\s+(?:IF\s+NOT\s+EXISTS\s+)?(?=.*?\bAS\b))(" + NAME + ")")
CTE_NAME = r"(?i)(?:\bWITH\s+(?:RECURSIVE\s+)?|,\s*)([`\"\w$]++)\s*+(?:" + CUT_PATTERN + r"\s*+)?+AS\s+(?:NOT\s+)?(?:MATERIALIZED\s+)?" + CUT_PATTERN
BAD_CTE = r"(?i)^\s*WITH\s+(?:RECURSIVE\s+)?(?!RECURSIVE\b)[`\"\w$]++\s*+(?:" + CUT_PATTERN + r"\s*+)?+(?!AS\b)"


def mask(sql: Column) -> Column:
    """Blank out comments and what string literals hold."""
    return F.regexp_replace(F.regexp_replace(sql, HIDDEN, " $1$2 "), NOT_A_CLAUSE, "=")


def flat_pieces(text: Column) -> Column:
    """The text without parentheses, and each parenthesis's content likewise, innermost first."""
    state = F.struct(text.alias("rest"), F.array().cast("array<string>").alias("cut"))

    def cut_innermost(at: Column, _: Column) -> Column:
        found = F.regexp_extract_all(at["rest"], F.lit(r"\(([^()]*+)\)"), 1)
        return F.when(F.size(found) > 0, F.struct(
            F.regexp_replace(at["rest"], r"\([^()]*+\)", f" {CUT} ").alias("rest"), F.concat(at["cut"], found).alias("cut"),
        )).otherwise(at)

    return F.aggregate(F.regexp_extract_all(text, F.lit(r"\("), 0), state, cut_innermost,
                       lambda at: F.concat(at["cut"], F.array(at["rest"])))


def _each(pieces: Column, pattern: str) -> Column:
    """All that the first group of `pattern` matches in any of the pieces."""
    return F.flatten(F.transform(pieces, lambda piece: F.regexp_extract_all(piece, F.lit(pattern), 1)))


def _tables_read(piece: Column) -> Column:
    """Names in the FROM clauses of a query, or in a parenthesised join; arguments like `year FROM day` have none."""
    query = piece.rlike(r"(?i)^\s*(?:SELECT|WITH|FROM|INSERT|MERGE|UPDATE|DELETE|CREATE|EXPLAIN|REPLACE|" + CUT_PATTERN + ")")
    clauses = F.when(query, F.regexp_extract_all(piece, F.lit(FROM_CLAUSE), 1)) \
        .when(piece.rlike(r"(?i)\bJOIN\b"), F.array(piece)).otherwise(F.array().cast("array<string>"))
    items = F.flatten(F.transform(clauses, lambda clause: F.split(clause, BETWEEN_TABLES)))
    return F.transform(items, lambda item: F.regexp_extract(item, TABLE, 1))


def _clean_name(name: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(name, "`", ""), r"\s*\.\s*", ".")


def _qualify(name: Column, default_schema: Column) -> Column:
    return F.when(~name.contains(".") & default_schema.isNotNull(), F.concat(default_schema, F.lit("."), name)) \
        .otherwise(name)


def statement_tables(statements: DataFrame) -> DataFrame:
    """(sql, default_schema) -> one row per (statement, direction, table) or error."""
    texts = statements.select("sql", "default_schema", F.posexplode(F.split(mask(F.col("sql")), ";")).alias("statement", "text"))
    # the target of DELETE FROM is written, not read
    text = F.regexp_replace("text", r"(?i)\bDELETE\s+FROM\b", "DELETE INTO")
    pieces = texts.where(F.trim("text") != "").select("sql", "default_schema", "statement", F.inline(F.array(F.struct(flat_pieces(text).alias("pieces")))))
    whole = F.element_at("pieces", -1)
    error = F.when(whole.rlike("[()]"), "parentheses do not match").when(whole.rlike(BAD_CTE), "malformed CTE: missing AS")
    names = pieces.select(
        "sql", "default_schema", "statement", error.alias("error"),
        F.transform(F.flatten(F.transform("pieces", _tables_read)), _clean_name).alias("reads"),
        F.transform(_each(F.col("pieces"), TARGET), _clean_name).alias("writes"),
        F.transform(_each(F.col("pieces"), CTE_NAME), lambda x: F.lower(_clean_name(x))).alias("ctes"),
    )
    reads = F.filter("reads", lambda x: (x != "") & ~F.array_contains(F.col("ctes"), F.lower(x)))

    def rows(tables: Column | str, direction: str) -> Column:
        return F.transform(tables, lambda x: F.struct(
            F.lit(direction).alias("direction"), _qualify(x, F.col("default_schema")).alias("table"), F.lit(None).cast("string").alias("error")))

    failed = F.array(F.struct(F.lit(None).cast("string").alias("direction"), F.lit(None).cast("string").alias("table"), F.col("error").alias("error")))
    found = F.when(F.col("error").isNull(), F.concat(rows(reads, "input"), rows("writes", "output"))).otherwise(failed)
    return names.select("sql", "default_schema", "statement", F.inline(F.array_distinct(found)))


def query_log_tables(queries: DataFrame) -> DataFrame:
    """Per logged query: the tables each statement reads and writes."""
    q = queries.select("query_id", "sql", "default_schema").dropDuplicates(["query_id"])
    texts = q.select("sql", "default_schema").distinct()
    found = statement_tables(texts)
    return q.join(found, [q["sql"].eqNullSafe(found["sql"]),
                          q["default_schema"].eqNullSafe(found["default_schema"])]).select(
        "query_id", F.col("statement").cast("int").alias("statement"), "direction", "table", "error")
