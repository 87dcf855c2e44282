"""Small cluster datasets for tests. All names, prices and costs are synthetic."""

import random
from datetime import timedelta

from tests.support import parse_utc

HOUR, DAY = 3_600, 86_400

SETTING_AMOUNTS = {
    "usd_krw": 1_000.0,
    "electricity_price_krw_per_kwh": 100.0,
    "pue": 1.5,
    "idle_power_ratio": 0.25,
    "years": 4.0,
    "residual_value_ratio": 0.1,
    "maintenance_rate_annual": 0.05,
    "gpus_per_engineer": 500.0,
    "engineer_cost_annual_krw": 50_000_000.0,
    "rack_space_krw_per_month": 10_000.0,
    "network_capex_ratio": 0.1,
    "daily_budget_krw": 3_000.5,
    "daily_budget_krw:red": 5_000.5,
}

SETTINGS = [
    dict(
        setting_name=name,
        amount=amount,
        source_note="test value",
        confidence="low" if name in ("pue", "residual_value_ratio") else "high",
        sensitivity=name in ("usd_krw", "years"),
    )
    for name, amount in SETTING_AMOUNTS.items()
]


def card(
    gpu_type,
    instance_type,
    modern_instance_type=None,
    scaling_factor=None,
    per_node=2,
    capex=8_000_000.0,
):
    return dict(
        gpu_type=gpu_type,
        instance_type=instance_type,
        modern_instance_type=modern_instance_type,
        perf_scaling_factor=scaling_factor,
        gpus_per_node=per_node,
        capex_krw=capex,
        gpu_tdp_kw=0.25,
    )


CATALOG = [
    card("FAST", "fast.big", "new.big", 2.0, per_node=4) | dict(node_overhead_kw=0.5),
    card("SLOW", "slow.small", "new.big", 4.0),
    card("RARE", "never.quoted", "new.big"),
    card("MISC", "old.mixed", per_node=8),
]


def make_quote(
    instance_type,
    price,
    market="on_demand",
    effective="2023-12-01",
    collected="2024-03-06",
    region="home-1",
):
    return dict(
        instance_type=instance_type,
        market=market,
        cloud_region=region,
        effective_at=parse_utc(effective),
        usd_per_gpu_hour=price,
        source_name="test",
        collected_at=parse_utc(collected),
    )


QUOTES = [make_quote("fast.big", 2.0), make_quote("slow.small", 1.0)]
PRICING = dict(gpu_catalog=CATALOG, cost_settings=SETTINGS, price_quotes=QUOTES)


def task(job, role="worker", plan_gpu=100, gpu_type="FAST", inst_num=1, **extra_cols):
    return dict(
        job_name=job,
        task_name=role,
        plan_gpu=plan_gpu,
        gpu_type=gpu_type,
        inst_num=inst_num,
        **extra_cols,
    )


def instance(job, worker, start, end, role="worker", **extra_cols):
    return dict(
        job_name=job,
        task_name=role,
        worker_name=worker,
        start_time=start,
        end_time=end,
        **extra_cols,
    )


def sensor(job, worker, reading, role="worker", **extra_cols):
    return dict(
        job_name=job,
        task_name=role,
        worker_name=worker,
        gpu_wrk_util=reading,
        **extra_cols,
    )


def make_event(
    event_id,
    time,
    gpu_seconds=3_600,
    team="red",
    gpu_type="SLOW",
    delay=0.0,
    **extra_cols,
):
    event_time = parse_utc(time) if time else None
    arrived_at = (event_time or parse_utc("2024-02-01")) + timedelta(seconds=delay)
    columns = dict(
        event_time=event_time,
        arrived_at=arrived_at,
        team=team,
        gpu_type=gpu_type,
        gpu_seconds=gpu_seconds,
    )
    return dict(event_id=event_id, **columns, **extra_cols)


def worked_example() -> dict[str, list[dict]]:
    """Build a dataset of ten instances, one per edge case, small enough to verify by hand."""
    cases = [
        ("j1", "worker", 0, 7_200, 50),  # ends on an hour boundary
        ("j1", "worker", 1_800, 5_400, 120),  # utilization exceeds the request
        ("j1", "ps", 0, 7_200, 0),  # half a GPU with a null GPU type
        ("j2", "tensorflow", 3_600, 10_800, None),  # two GPUs and a null reading
        ("j3", "JupyterTask", 0, None, 5),  # null end time
        ("j4", "worker", 3_600, 3_600, 10),  # zero duration
        ("j4", "worker", 7_200, 3_600, 10),  # negative duration
        ("j4", "worker", None, 3_600, 10),  # null start time
        ("j5", "evaluator", 0, 3_600, 0),  # no GPU requested
    ]
    unmonitored_orphan = instance("j9", "w9", 0, 14_400, "tensorflow")
    return dict(
        trace_jobs=[
            dict(job_name=f"j{n}", inst_id=f"i{n}", user_name="u1") for n in range(1, 6)
        ],
        group_tags=[
            dict(inst_id="i1", group_name=team) for team in ("red", "red", "blue")
        ],
        trace_tasks=[
            task("j1", inst_num=2),
            task("j1", "ps", 50, None),
            task("j2", "tensorflow", 200, "SLOW"),
            task("j3", "JupyterTask", 25, "SLOW"),
            task("j4"),
            task("j5", "evaluator", None, None),
            task("j9", "tensorflow", 100, "SLOW"),
        ],
        trace_instances=[
            instance(c[0], f"w{n}", c[2], c[3], c[1]) for n, c in enumerate(cases)
        ]
        + [unmonitored_orphan],
        trace_sensors=[sensor(c[0], f"w{n}", c[4], c[1]) for n, c in enumerate(cases)],
        machine_specs=[
            dict(machine="m1", gpu_type="FAST", cap_gpu=4),
            dict(machine="m2", gpu_type="SLOW", cap_gpu=2),
        ],
        **PRICING,
    )


def edge_case_cluster() -> dict[str, list[dict]]:
    """Generate five weeks of edge cases: nulls, duplicates, orphan rows, negative times and one very large job."""
    rng = random.Random(7)
    choice = rng.choice
    roles = [
        "worker",
        "ps",
        "PyTorchWorker",
        "tensorflow",
        "JupyterTask",
        "evaluator",
        "Worker",
        "worker ",
        "",
        "탐색",
    ]
    gpu_types = ["FAST", "FAST", "SLOW", "SLOW", "MISC", "RARE", "fast", None]
    teams = [
        "red",
        "Red",
        "blue",
        "",
        "😀",
        "～",
        None,
    ]
    hosts = ["m0", "m1", "m2", "m3", "m4", "m5"]
    tables = {
        name: []
        for name in (
            "trace_jobs",
            "trace_tasks",
            "trace_instances",
            "trace_sensors",
            "group_tags",
        )
    }

    def sample_interval(start):
        duration = choice([0, -60, 1, 1_800, HOUR, 7_001, 30_011, DAY, 400_009])
        return choice(
            [(start, start + duration)] * 6
            + [(start, None), (None, start), (None, None)]
        )

    for job_index in range(120):
        job, inst_id = f"j{job_index}", choice([f"i{job_index}"] * 5 + ["shared", None])
        submit_time = choice(
            [rng.randrange(-2 * DAY, 33 * DAY), rng.randrange(33) * DAY]
        )
        if job_index % 17:
            tables["trace_jobs"].append(
                dict(
                    job_name=job, inst_id=inst_id, user_name=choice(["u1", "u2", None])
                )
            )
        tables["group_tags"] += [
            dict(
                inst_id=inst_id or "unused",
                group_name=choice(teams),
                workload=choice([None, None, "", "bert", "Bert "]),
            )
            for _ in range(rng.randrange(3))
        ]
        for role in rng.sample(roles, rng.randint(1, 3)):
            start, end = sample_interval(submit_time * 2)
            task_cols = dict(
                plan_cpu=choice([None, 0, 600]),
                plan_mem=choice([None, 0, 29.5]),
                start_time=start,
                end_time=end,
            )
            plan_gpu = choice([None, 0, -5, 12.5, 25, 100, 100, 100, 800])
            if job_index % 13:
                gpu_request = (
                    plan_gpu,
                    choice(gpu_types),
                    choice([None, 0, 1, 1, 1, 2.5, 4]),
                )
                tables["trace_tasks"].append(
                    task(
                        job,
                        role,
                        *gpu_request,
                        status=choice(["Failed", "Running", None]),
                        **task_cols,
                    )
                )
            for worker in [None] + [
                f"w{n}" for n in range(150 if job_index == 5 else rng.randint(1, 4))
            ]:
                instance_cols = dict(
                    inst_id=inst_id, machine=choice(hosts + ["gone", None])
                )
                attempts = [
                    instance(
                        job,
                        worker,
                        *sample_interval(submit_time + choice([0, 59])),
                        role,
                        **instance_cols,
                    )
                    for _ in range(2)
                ]
                tables["trace_instances"] += choice(
                    [attempts[:1]] * 4 + [[], attempts, attempts[:1] * 3]
                )
                if worker and rng.random() < 0.6:
                    sensor_cols = dict(
                        cpu_usage=choice([None, 250.5]),
                        avg_mem=choice([None, 40.0]),
                        inst_id=inst_id,
                        machine=choice(hosts),
                    )
                    tables["trace_sensors"].append(
                        sensor(
                            job,
                            worker,
                            choice([None, 0, 25, rng.uniform(0, 130)]),
                            role,
                            **sensor_cols,
                        )
                    )

    def sample_timestamp(days):
        return parse_utc("2024-01-03") + timedelta(
            seconds=choice(
                [rng.uniform(0, days * DAY), rng.randrange(days * 4) * 6 * HOUR]
            )
        )

    quotes = [
        make_quote(
            instance_type,
            rng.uniform(0.2, 3),
            market,
            region=choice(["home-1", "home-1", "far-2"]),
        )
        | dict(
            effective_at=sample_timestamp(12),
            collected_at=choice([parse_utc("2024-03-01"), parse_utc("2024-03-05")]),
        )
        for instance_type in (
            "fast.big",
            "slow.small",
            "old.mixed",
            "new.big",
            "Fast.Big",
        )
        for market in ["on_demand", "reserved"] * 4 + ["spot"] * 60
    ]
    events = [
        make_event(
            event_id,
            choice([sample_timestamp(16).isoformat()] * 9 + [None]),
            choice([None, -1, 0, 977, 4_001, 9_013]),
            choice(teams),
            choice(gpu_types),
            delay=choice([0, 5, -90, HOUR, HOUR + 1e-6, 3 * DAY]),
            service_name=choice([None, "chat", "Chat"]),
            input_tokens=choice([None, 0, 1_234]),
            output_tokens=choice([None, 0, 77]),
        )
        for event_id in range(900)
    ]
    capacities = [
        ("FAST", 8),
        ("FAST", 4.5),
        ("SLOW", 2),
        ("MISC", 8),
        ("RARE", 2),
        (None, 2),
        ("CPU", 0),
        ("LOST", None),
    ]
    return tables | dict(
        machine_specs=[
            dict(machine=f"m{n}", gpu_type=gpu_type, cap_gpu=gpus)
            for n, (gpu_type, gpus) in enumerate(capacities)
        ],
        machine_metrics=[
            dict(
                worker_name=f"w{n % 50}",
                machine=choice(hosts),
                start_time=start,
                end_time=end,
                machine_gpu=choice([None, 0, 310.5]),
            )
            for n, (start, end) in enumerate(
                sample_interval(rng.randrange(30 * DAY)) for _ in range(80)
            )
        ],
        price_quotes=quotes + quotes[::9],
        usage_events=events + events[::7],
        gpu_catalog=CATALOG,
        cost_settings=SETTINGS,
    )
