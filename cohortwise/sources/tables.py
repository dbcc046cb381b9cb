"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "raw_deliveries": """
        envelope string, source_file string, source_file_row_number bigint, loaded_at timestamp,
        load_run_id string""",
    "batch_lines": "data_file string, line_number bigint, line_text string, landed_at timestamp",
    "batch_manifests": """
        manifest_file string, batch_id string, schema_version string, data_file string,
        data_file_sha256 string, row_count bigint, landing_key string, uploaded_at timestamp""",
    "survey_exports": "export_file string, record_number bigint, csv_record string",
    "export_register": """
        export_file string, file_sha256 string, expected_responses bigint, local_authority string""",
    "indicator_catalog": """
        question_code string, indicator_label string, category_code string, category_label string,
        scale_code string, direction string, interpretation_note string, source_position int""",
    "answer_scales": """
        scale_code string, answer_value string, answer_display_order int, is_adverse_answer boolean""",
    "load_runs": """
        run_id string, batch_id string, source_file string, status string, expected_row_count bigint,
        observed_batch_row_count bigint, started_at timestamp, completed_at timestamp, exit_code int""",
    "copy_history": """
        file_name string, table_name string, status string, row_count bigint, error_count bigint,
        first_error_message string, pipe_received_time timestamp, last_load_time timestamp""",
    "query_history": """
        query_id bigint, warehouse_name string, execution_status string, query_tag string,
        start_time timestamp""",
    "warehouse_metering": "warehouse_name string, start_time timestamp, credits_used decimal(18,9)",
    "dashboard_requests": """
        request_id bigint, trust_id string, school_id string, category_code string, question_code string,
        period_from string, period_to string""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) without triggering a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
