"""Declared schemas of the input tables and a schema-checked reader.

Tables are read with ``spark.read.schema(...)`` so a job never depends on
schema inference, and column pruning / filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _I, _L, _B, _TS = (T.StringType(), T.DoubleType(), T.IntegerType(),
                           T.LongType(), T.BooleanType(), T.TimestampType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The ten bank-transaction averages of an application, in table order.
BANK_AVERAGES = [
    "avg_credit_turnover", "avg_debit_turnover", "avg_end_of_month_balance",
    "avg_nb_gambling_tx", "avg_nb_cash_withdrawals", "avg_salary_amount",
    "avg_nb_direct_debits", "avg_nb_rejected_payments", "avg_savings_transfers",
    "avg_nb_short_term_loans",
]

# Code (categorical) columns of an application.
APPLICATION_CODES = [
    "verified_bank_code", "project_type_code", "marital_status_code",
    "verified_housing_code", "partner_code", "business_provider_code", "product_type",
]

# Numeric model inputs of an application used by binning jobs.
APPLICATION_NUMERIC = [
    "main_net_monthly_income", "mortgage_amount", "loan_amount", "bureau_rating",
    "prop_time_in_overdraft", "personal_age", *BANK_AVERAGES,
]

LOAN_APPLICATIONS = _schema(
    ("contract_reference", _S), ("application_date", _TS),
    ("declared_date_of_birth", _S), ("verified_date_of_birth", _TS),
    ("personal_age", _D), ("dataframe", _S), ("dn3_12", _I), ("dn2_6", _I),
    ("main_net_monthly_income", _D), ("mortgage_amount", _D), ("loan_amount", _D),
    ("bureau_rating", _D), ("prop_time_in_overdraft", _D),
    *[(c, _D) for c in BANK_AVERAGES],
    *[(c, _S) for c in APPLICATION_CODES],
)

MODEL_SCORES = _schema(
    ("score_id", _L), ("contract_reference", _S), ("model_version", _S),
    ("predict_prob", _D), ("predict_score", _D), ("scored_at", _TS),
)

RECENT_DEMANDS = _schema(
    ("contract_reference", _S), ("application_date", _TS), ("ingested_at", _TS),
    ("partner_code", _S), ("product_type", _S), ("business_provider_code", _S),
    ("declared_housing_code", _S), ("bureau_rating", _D),
    ("normalized_consistency_score", _I), ("preapproval_score_value", _D),
    ("score_category_declared", _S), ("preapproval_reason", _S),
    ("is_rejected_by_uwrs", _S), ("main_net_monthly_income", _D),
    ("mortgage_amount", _D), ("loan_amount", _D), ("personal_age", _D),
    ("prop_time_in_overdraft", _D), ("verified_bank_code", _S),
    ("project_type_code", _S), ("marital_status_code", _S),
)

CONTRACT_FLAGS = _schema(
    ("contract_reference", _S), ("is_repeat_business", _B), ("flag_source", _S),
    ("updated_at", _TS),
)

PARTNERS = _schema(
    ("partner_code", _S), ("partner_name", _S), ("channel", _S),
    ("onboarded_at", _TS), ("is_active", _B),
)

LEAD_FLAGS = [f"b_focus_{c}" for c in "abcdefghij"]

# The eleven area figures of a lead, in table order, with their types.
LEAD_AREA_FIGURES = [
    ("q_avg_household_size", _D), ("q_households_total", _L),
    ("q_hh_top_quintile", _L), ("q_top_quint_by_total_hh", _D),
    ("q_buying_power_per_head", _D), ("q_population_total", _L),
    ("q_pop_degree_college", _L), ("q_degree_by_total_pop", _D),
    ("q_care_spend_per_head", _D), ("q_health_spend_per_head", _D),
    ("q_effects_spend_per_head", _D),
]

LEADS = _schema(
    ("lead_id", _L), ("b_was_contacted", _I), ("b_purchased", _I),
    *[(c, _I) for c in LEAD_FLAGS],
    ("q_opening_days", _D), ("q_opening_hours", _S),
    *LEAD_AREA_FIGURES,
)

SCHEMAS = {
    "loan_applications": LOAN_APPLICATIONS,
    "model_scores": MODEL_SCORES,
    "recent_demands": RECENT_DEMANDS,
    "contract_flags": CONTRACT_FLAGS,
    "partners": PARTNERS,
    "leads": LEADS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def double_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files (quoted fields escaped by doubling the quote).

    With ``schema`` no inference pass is run over the data; without it the
    types are inferred, which costs one extra scan of the files."""
    reader = spark.read.option("header", True).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


#: CSV that keeps every value: null apart from empty text, blanks, quotes, line breaks and microseconds.
EXTRACT_FORMAT = {
    "header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "nullValue": "", "emptyValue": '""', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the CSV files of ``sinks.write_extract``.

    A field with nothing in it is null, one with empty quotes is empty text.
    Spark tells them apart only if the null mark it uses inside isn't empty."""
    return spark.read.schema(schema).options(**EXTRACT_FORMAT | {"emptyValue": "", "nullValue": "\0null"}).csv(path)


def sql_population(spark: SparkSession, sql_text: str, tables: dict[str, DataFrame],
                   args: dict | None = None) -> DataFrame:
    """Run a SQL text over named tables, with named parameters (``:name``)
    bound by value rather than pasted into the text.

    Each table is registered as a temporary view under its name, so the
    statement is planned by Catalyst with pushdown into the sources."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql_text, args=args or None)
