"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.rules import Chart, require
from ledgerloom.session import resolve_hadoop_path

_BAR_SCHEMA = "open_price double, high_price double, low_price double, close_price double, adj_close double, volume double"

SCHEMAS = {
    "filing_lines": """
        source_file string, company_id string, filing_version string, period_order string, account_code string,
        account_desc string, amount string, money_scale string, received_at timestamp_ntz""",
    "share_forms": """
        source_file string, company_id string, form_version string, capital_type string, total_shares string,
        common_shares string, preferred_shares string, has_type_column boolean, received_at timestamp_ntz""",
    "company_registry": """
        company_id string, legal_name string, sector string, registry_status string, registered_on date""",
    "listings": "company_id string, ticker string, company_name string",
    "daily_quotes": f"symbol string, quote_time timestamp_ntz, {_BAR_SCHEMA}, fetched_at timestamp_ntz",
    "landed_files": """
        file_id bigint, dataset string, file_path string, modified_at timestamp_ntz, landed_at timestamp_ntz,
        file_bytes binary, file_uri string""",
    "quote_responses": f"""
        request_id bigint, quote_time timestamp_ntz, bars array<struct<symbol string, {_BAR_SCHEMA}>>,
        fetched_at timestamp_ntz""",
    "account_chart": "category string, account_code string, account_name string",
    "split_notices": "notice_id bigint, company_id string, effective_on date, new_shares bigint, old_shares bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an optional table exists in the data directory."""
    fs, path = resolve_hadoop_path(spark, f"{data_dir}/{name}.parquet")
    return fs.exists(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, basePath=data_dir
    )
    # Use a glob to support single-file tables; a plain path must be a directory.
    return reader.parquet(f"{data_dir}/{name}[.]parquet")


def load_chart(chart_df: DataFrame) -> Chart:
    """Collect an ``account_chart`` table into a lookup by category and code. Raise on conflicting account names."""
    rows = chart_df.select("category", "account_code", "account_name").collect()
    chart: dict[str, dict[str, str]] = {}
    for category, code, account in sorted(rows):
        existing = chart.setdefault(category, {}).setdefault(code, account)
        require(
            existing == account,
            f"the chart gives {category} code {code} two names: {existing} and {account}",
        )
    return chart
