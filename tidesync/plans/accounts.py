"""Account jobs: checks and bulk updates of ``customer_accounts`` that rewrite
only the rows whose value actually moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.functions.names import col
from tidesync.operators.changes import change_summary, update_set
from tidesync.operators.classify import ACTION, NOOP, UPDATE
from tidesync.operators.columns import check_constraints
from tidesync.sources.sink import change_table
from tidesync.sources.tables import read_table
from tidesync.spec import TableSpec

ACCOUNTS = "customer_accounts"
KEY = "customer_id"
ACCOUNT_SPEC = TableSpec(keys=(KEY,))


def account_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and required-column checks of the account table."""
    return check_constraints(read_table(spark, data_dir, ACCOUNTS), KEY, ["created"])


def _state_update(accounts: DataFrame, expr) -> DataFrame:
    return update_set(accounts.withColumn("_old_state", F.col("state_abbrev")), {"state_abbrev": expr}, ACCOUNT_SPEC)


def _changed(result: DataFrame) -> DataFrame:
    return result.where(F.col(ACTION) == UPDATE).select(
        col(KEY), F.col("_old_state").alias("old_state"), F.col("state_abbrev").alias("new_state")
    )


def account_state_uppercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case every state code; report only the accounts whose value moves."""
    accounts = read_table(spark, data_dir, ACCOUNTS)
    return _changed(_state_update(accounts, F.upper(F.col("state_abbrev"))))


def account_state_upper_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim surrounding spaces from state codes and upper-case them; report only
    the accounts whose value moves."""
    accounts = read_table(spark, data_dir, ACCOUNTS)
    return _changed(_state_update(accounts, F.upper(F.trim(F.col("state_abbrev")))))


def normalise_states(spark: SparkSession, path: str) -> dict:
    """Trim and upper-case the state codes of the account table at ``path``, partitioned by state."""

    def change(stored: DataFrame) -> DataFrame:
        return _state_update(stored, F.upper(F.trim(F.col("state_abbrev")))).withColumnRenamed("_old_state", "_old_state_abbrev")

    return change_table(spark, path, "state_abbrev", change)


def uppercase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows rewritten and rows skipped as no-ops by the upper-casing job."""
    accounts = read_table(spark, data_dir, ACCOUNTS)
    return change_summary(_state_update(accounts, F.upper(F.col("state_abbrev"))), actions=(UPDATE, NOOP))
