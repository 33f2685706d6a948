"""Labelled findings for the secret scan, made from the documents themselves.

Where no reviewed findings are at hand, a rule labels the clear ones.  A value that is
assigned to a token, key, secret or password counts as a secret, quoted or not.  False
alarms are values of names such as id or checksum, and numbers that are not assigned to
a name.  The rule cannot judge other candidates (nor names such as token_url), so they
have no label and teach nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.llm.secrets import candidates, secrets

# What stands between a name and its value.
ASSIGNED = "[^a-z0-9]*[=:][^a-z0-9]*$"
SECRET = f"(token|key|secret|password|passwd|pwd)([_-][a-z0-9]+)*{ASSIGNED}"
HARMLESS = f"(?<![a-z0-9])(id|uuid|order|commit|checksum|digest|etag|integrity|sha[0-9]*|md5|version|url|href|src|path|file){ASSIGNED}"


def labelled(found: DataFrame) -> DataFrame:
    """Candidates with a ``label``: 1 for a secret, 0 for a false alarm, null if unknown."""
    before = F.concat("before_that", F.lit(" "), "before", F.lit(" "), "lead")
    secret, harmless = before.rlike(SECRET), before.rlike(HARMLESS)
    number = ~F.col("candidate").rlike("[A-Za-z]") & ~before.rlike("[=:][^a-z0-9]*$")
    return found.withColumn("label", F.when(secret & ~harmless, 1).when((harmless | number) & ~secret, 0))


def run_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Key-like words of the documents, each a secret or a false alarm, learned from findings that the rule labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return secrets(docs, labelled(candidates(docs)))
