"""Explicit schemas for the input tables. Avoiding schema inference keeps types stable as the data changes."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
COUNT = LongType()
TIME = TimestampType()
FLAG = BooleanType()


def _build_schema(**columns) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Trace feeds have no header, so the order of the columns is part of the format.
TRACE_SCHEMAS = {
    "trace_jobs": _build_schema(
        job_name=TEXT,
        inst_id=TEXT,
        user_name=TEXT,
        status=TEXT,
        start_time=NUMBER,
        end_time=NUMBER,
    ),
    "trace_tasks": _build_schema(
        job_name=TEXT,
        task_name=TEXT,
        inst_num=NUMBER,
        status=TEXT,
        start_time=NUMBER,
        end_time=NUMBER,
        plan_cpu=NUMBER,
        plan_mem=NUMBER,
        plan_gpu=NUMBER,
        gpu_type=TEXT,
    ),
    "trace_instances": _build_schema(
        job_name=TEXT,
        task_name=TEXT,
        inst_name=TEXT,
        worker_name=TEXT,
        inst_id=TEXT,
        status=TEXT,
        start_time=NUMBER,
        end_time=NUMBER,
        machine=TEXT,
    ),
    "trace_sensors": _build_schema(
        job_name=TEXT,
        task_name=TEXT,
        worker_name=TEXT,
        inst_id=TEXT,
        machine=TEXT,
        gpu_name=TEXT,
        cpu_usage=NUMBER,
        gpu_wrk_util=NUMBER,
        avg_mem=NUMBER,
        max_mem=NUMBER,
        avg_gpu_wrk_mem=NUMBER,
        max_gpu_wrk_mem=NUMBER,
        read_bytes=NUMBER,
        write_bytes=NUMBER,
        read_count=NUMBER,
        write_count=NUMBER,
    ),
    "group_tags": _build_schema(
        inst_id=TEXT, user_name=TEXT, gpu_type_spec=TEXT, group_name=TEXT, workload=TEXT
    ),
    "machine_specs": _build_schema(
        machine=TEXT, gpu_type=TEXT, cap_cpu=NUMBER, cap_mem=NUMBER, cap_gpu=NUMBER
    ),
    "machine_metrics": _build_schema(
        worker_name=TEXT,
        machine=TEXT,
        start_time=NUMBER,
        end_time=NUMBER,
        machine_cpu_iowait=NUMBER,
        machine_cpu_kernel=NUMBER,
        machine_cpu_usr=NUMBER,
        machine_gpu=NUMBER,
        machine_load_1=NUMBER,
        machine_net_receive=NUMBER,
        machine_num_worker=NUMBER,
        machine_cpu=NUMBER,
    ),
}

SCHEMAS = {
    **TRACE_SCHEMAS,
    "landed_files": _build_schema(
        file_name=TEXT, feed=TEXT, collected_at=TIME, listed_sha256=TEXT, body=TEXT
    ),
    "price_quotes": _build_schema(
        instance_type=TEXT,
        market=TEXT,
        cloud_region=TEXT,
        effective_at=TIME,
        usd_per_gpu_hour=NUMBER,
        source_name=TEXT,
        collected_at=TIME,
    ),
    "usage_events": _build_schema(
        event_id=COUNT,
        event_time=TIME,
        arrived_at=TIME,
        team=TEXT,
        gpu_type=TEXT,
        gpu_seconds=COUNT,
        service_name=TEXT,
        input_tokens=COUNT,
        output_tokens=COUNT,
    ),
    "gpu_catalog": _build_schema(
        gpu_type=TEXT,
        instance_type=TEXT,
        modern_instance_type=TEXT,
        perf_scaling_factor=NUMBER,
        gpus_per_node=COUNT,
        capex_krw=NUMBER,
        gpu_tdp_kw=NUMBER,
        node_overhead_kw=NUMBER,
    ),
    "cost_settings": _build_schema(
        setting_name=TEXT,
        amount=NUMBER,
        source_note=TEXT,
        confidence=TEXT,
        sensitivity=FLAG,
    ),
    "cost_incidents": _build_schema(
        incident_id=COUNT, team=TEXT, day_index=COUNT, review_status=TEXT
    ),
    "spot_leases": _build_schema(
        lease_id=COUNT,
        instance_type=TEXT,
        cloud_region=TEXT,
        launched_at=TIME,
        last_seen_at=TIME,
        outcome=TEXT,
    ),
}

FEEDS = (*TRACE_SCHEMAS, "price_list", "rate_card", "spot_history")
MANIFEST_SCHEMA = _build_schema(
    file_name=TEXT, feed=TEXT, collected_at=TIME, listed_sha256=TEXT
)

MANUALLY_MAINTAINED_TABLES = ("gpu_catalog", "cost_settings")
# CSV options for those tables and the manifest. The header must match the schema's column names and order.
CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "mode": "FAILFAST",
    "timeZone": "UTC",
}

# Added to every ingested row to record its source.
LINEAGE_COLUMNS = ["source_file", "collected_at"]

TASK_KEY = ["job_name", "task_name"]
INSTANCE_KEY = ["job_name", "task_name", "worker_name"]
PRICE_SERIES_KEY = ["instance_type", "market", "cloud_region"]

# Expected primary key of each trace table. The source data can violate these, so they are validated.
TRACE_KEYS = {
    "trace_jobs": ["job_name"],
    "trace_tasks": TASK_KEY,
    "trace_instances": INSTANCE_KEY,
    "trace_sensors": INSTANCE_KEY,
    "group_tags": ["inst_id"],
    "machine_specs": ["machine"],
    "machine_metrics": ["worker_name", "machine"],
}
