"""Seeded generators of edge-case rows. All text is synthetic, including the deliberately malformed values."""

import json
import math
import random
from datetime import timedelta

from tests import rows
from wagemill.schema import FEATURES, MODEL_INPUTS, POSTING_COLUMNS

NAN, INF = math.nan, math.inf
WIDE_SPACE = chr(0x3000)
HARD_SPACE = chr(0xA0)
NEXT_LINE = chr(0x85)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    None,
    "",
    " ",
    "Analyst",
    "analyst",
    f"{WIDE_SPACE}Analyst\t",
    f"Analyst{NEXT_LINE}",
    "Data  Analyst",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    'say "hi", \\ then\r\nleave\n',
    "x" * 3000,
    "null",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{ROCKET}",
]
COUNTRIES = [
    None,
    "",
    "Northland",
    f"Northland{HARD_SPACE}",
    "northland",
    "Southland",
    "Ythmark",
]
DATES = [
    None,
    "",
    "2024-02-01",
    "2024-03-02",
    "2024-02-29",
    "1500-01-01",
    "9999-12-31",
    "2023-02-29",
    "2024-2-1",
    " 2024-02-01",
    "2024-02-01\n",
    "2024-02-01T00:00:00",
    "0000-01-01",
    "２０２４-02-01",
    "soon",
]
EDGE_CASE_JOB_VALUES = {
    "job_title": TEXTS,
    "industry": TEXTS,
    "education_required": [None, "", "PhD", "Bachelor"],
    "salary_currency": [None, "", "EUR"],
    "experience_level": [None, "", "EN", "SE", "EX", "senior", "lead", "ex", "EN "],
    "employment_type": [None, "PT", "CT", "FL", "freelance", "ft"],
    "company_size": [None, "S", "L", "XL"],
    "company_location": COUNTRIES,
    "employee_residence": COUNTRIES,
    "remote_ratio": [None, 0, 50, 25, -1, 101],
    "years_experience": [None, -1, 0, 1, 2, 12, 50, 51],
    "benefits_score": [None, NAN, INF, -INF, 0.0, 0.1, 3.3, 10.0, 10.5, -2.0],
    "posting_date": DATES,
    "application_deadline": DATES,
}
EDGE_CASE_POSTING_VALUES = {
    **EDGE_CASE_JOB_VALUES,
    "job_id": [None, "", "J7", "j7", "J7 "],
    "salary_usd": [None, -5, -1, 0, 4999, 5000, 1_000_000, 1_000_001],
    "required_skills": [
        None,
        "",
        ",",
        "a,, b ,",
        "SQL,sql, SQL",
        f"\t,{WIDE_SPACE}",
        "R, , Go, ",
        "ÉCRIRE",
    ],
    "job_description_length": [None, 9, 10, 50_000, 50_001],
    "company_name": TEXTS,
}
EDGE_CASE_REQUEST_VALUES = {
    **EDGE_CASE_JOB_VALUES,
    "required_skills": [
        None,
        [],
        [None],
        ["", HARD_SPACE],
        ["a,b"],
        ["SQL", "Spark", "Python"],
        [" sql", "SQL"],
    ],
    "days_open": [-1, 0, 3650, 3651],
}
LOG_TIMES = [
    None,
    "",
    "later",
    "2025-03-09",
    "2025-03-09 02:30:00",
    "2025-03-09T24:00:00",
    "2025-03-09T10:00",
    "2025-03-09T10:00:00Z",
    "2025-03-09T10:00:00.1234567",
    "2025-03-09T10:00:00.5",
    "2025-02-30",
]


def _perturb_row(rng, row, choices, probability):
    overrides = {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < probability
    }
    return row | overrides


def postings(rng):
    records = []
    for row_no in rng.sample(range(-50, 5000), 500):
        job_id = "PENDING" if rng.random() < 0.35 else f"J{row_no}"
        base_row = rows.make_posting(
            row_no, job_id=job_id, salary_usd=rng.randrange(30_000, 200_000, 500)
        )
        records.append(_perturb_row(rng, base_row, EDGE_CASE_POSTING_VALUES, 0.3))
    return records + [
        {**row, "row_no": 10**12 + i} for i, row in enumerate(records[:40])
    ]


def posting_lines(rng):
    valid_lines = rows.to_csv_lines([rows.make_posting(i) for i in range(100)])
    numbers = ["7", "+7", "50.0", "50.5", ".5", "1e3", " 7", "9" * 19]
    tokens = ["", '""', *numbers, '"1,2"', '"a""b"', 'a"b', '"a"b', "\\", '"']
    fuzzed_lines = [
        ",".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(300)
    ]
    files = {
        "good.csv": valid_lines,
        "noisy.csv": [
            "",
            ' Job ID,"SALARY USD",benefits_score,job_id,Job  Title',
            *fuzzed_lines,
        ],
        "kinds.csv": [
            "whole,truth,gappy,blank,long,day",
            f"1,TRUE,1,,{'9' * 19},2024-01-01",
            '-2,"false"',
        ],
        "header_only.csv": [",".join(reversed(POSTING_COLUMNS))],
        "blank.csv": ["", ""],
        "open_header.csv": ['job_id,"job_title', "a,b"],
    }
    lines = rows.make_delivery_lines(files)
    return rng.sample(lines, len(lines))


def score_requests(rng, n_requests=600):
    payloads = [
        _perturb_row(
            rng,
            rows.make_request_fields(
                days_open=rng.choice([None, 30]),
                posting_date="2024-02-01",
                application_deadline="2024-03-02",
            ),
            EDGE_CASE_REQUEST_VALUES,
            0.12,
        )
        for _ in range(150)
    ]
    records = []
    for request_id in rng.sample(range(10**6), n_requests):
        payload = (
            rows.make_request_fields() if rng.random() < 0.4 else rng.choice(payloads)
        )
        records.append(
            {
                "request_id": request_id,
                "request_ts": rows.at(600 * rng.randrange(330)),
                **payload,
            }
        )
    return records + records[:30]


def request_bodies(rng):
    records = []
    for request in score_requests(rng, 200)[:200]:
        fields = {
            name: request.get(name)
            for name in rows.REQUESTS_SCHEMA
            if name not in rows.REQUEST_BODIES_SCHEMA
        }
        body = json.dumps(
            {name: value for name, value in fields.items() if value is not None}
        )
        records.append(
            {**request, "body": rng.choice([body] * 15 + [None, body[:40], "[]"])}
        )
    return records + records[:10]


def cache_clears(rng):
    timestamps = [rows.at(600 * rng.randrange(330)) for _ in range(8)]
    return [
        {"clear_id": i, "cleared_at": ts}
        for i, ts in enumerate(timestamps + timestamps[:1])
    ]


def _generate_features(rng, shift=0.0):
    """Generate one row of features, mixing discrete columns (1 to 7 distinct values) with continuous ones."""

    def sample_discrete(max_level):
        return min(int(rng.random() * (max_level + 1) + shift), max_level) / 10

    return {
        name: rng.gauss(shift, 1) if i % 8 == 7 else sample_discrete(i % 8)
        for i, name in enumerate(FEATURES)
    }


def generate_feature_matrix(rng, n_rows):
    return [
        {
            "row_id": row_id,
            **_generate_features(rng),
            "salary_usd": rng.randrange(30_000, 90_000, 100),
        }
        for row_id in range(n_rows)
    ]


def prediction_log(rng, n_rows=400):
    edge_cases = {
        **{name: [None, NAN, INF, -INF] for name in FEATURES[:12]},
        FEATURES[2]: [9.0],
        "logged_at": LOG_TIMES,
    }
    records = []
    for entry_no in range(n_rows):
        day = rng.choice([0, 1, 2, 5, 7, 8, 9, 20, 27])
        entry = {
            **_generate_features(rng, shift=day / 60),
            FEATURES[-1]: None if day >= 20 else 0.1,
            "predicted_salary": rng.uniform(30_000, 90_000),
            "logged_at": (
                rows.START_TIME + timedelta(days=day, hours=rng.randrange(8))
            ).isoformat(),
        }
        records.append(
            {"entry_no": entry_no, **_perturb_row(rng, entry, edge_cases, 0.06)}
        )
    return records + [
        {**row, "entry_no": n_rows + i} for i, row in enumerate(records[:20])
    ]


def monitor_runs(rng):
    drift_shares = [None, NAN, INF, 0.0, 0.3, 0.30001, 0.405, 0.5455, 0.9545, 1.0]
    choices = {
        "data_quality_score": [None, NAN, 0.49, 0.5, 0.7, 0.95, 1.0],
        "missing_values_count": [None, 0, 0, 1, 12_345],
        "n_drifted_features": [None, 4, 5],
        "feature_drift_share": drift_shares,
        "prediction_drift_score": [None, NAN, INF, 0.15, 0.15005, 0.5, 0.58135, 1234.5],
    }
    return [
        _perturb_row(
            rng,
            {"monitor_id": i, "run_timestamp": rows.at(86_400 * rng.randrange(10))},
            choices,
            1,
        )
        for i in range(120)
    ]


def generate_model_runs(rng):
    def make_rmse_metrics(*values):
        return [{"name": "test_rmse", "value": value} for value in values]

    inputs = list(MODEL_INPUTS)
    choices = {
        "experiment": [
            "salary_training",
            "salary_training",
            "Salary_Training",
            "salary_preprocessing",
        ],
        "status": ["FINISHED", "FINISHED", "FAILED", "finished"],
        "start_time": [rows.at(0), rows.at(60)],
        "metrics": [
            None,
            [],
            [None],
            make_rmse_metrics(5.0),
            make_rmse_metrics(1.0, 7.0),
            make_rmse_metrics(2.0, NAN),
            make_rmse_metrics(3.0, None),
            make_rmse_metrics(INF),
        ],
        "artifacts": [
            None,
            [],
            [None],
            ["model"],
            ["model_file", None],
            ["preprocessor"],
            ["model", "preprocessor"],
        ],
        "input_features": [
            None,
            [None],
            inputs,
            [None, *inputs],
            inputs[::-1],
            [*inputs, inputs[0]],
            ["b", "a", "b"],
        ],
    }
    return [_perturb_row(rng, {"run_id": f"run-{i}"}, choices, 1) for i in range(150)]


def generate_fold_predictions(rng):
    records = []
    for _ in range(900):
        search_id = rng.randrange(25)
        trial_no = rng.randrange(4)
        actual = 0.1 if search_id < 3 else rng.uniform(30_000, 150_000)
        noise = 0 if search_id == 0 else rng.gauss(0, 2000 * search_id)
        row = {
            "search_id": search_id,
            "trial_no": trial_no + (search_id == 4),
            "fold_no": rng.randrange(2),
        }
        edge_cases = {"actual": [None, NAN, INF, 0.0], "predicted": [None, NAN, -INF]}
        records.append(
            _perturb_row(
                rng,
                {**row, "actual": actual, "predicted": actual + noise},
                edge_cases,
                0.04,
            )
        )
    return records + records[:25]
