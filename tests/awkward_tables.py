"""Small edge-case tables with nulls, infinities, ties, duplicates and hot keys.

All data is synthetic, including the deliberately malformed laboratory files.
"""

import random
from datetime import datetime, timedelta

from tastevin.sources.catalog import FEATURES, WINE_COLUMNS
from tests.support import INF, NAN

HEADERS = [header for _, header, _ in WINE_COLUMNS]
BOM = "\N{BYTE ORDER MARK}"
MISSING_VALUES = [None, NAN, INF, -INF]
EDGE_CASE_FIELDS = [
    *(
        "",
        "NA",
        "N/A",
        "NaN",
        "null",
        " NA ",
        '""',
        '" 7.5 "',
        " 6  ",
        "+6",
        "6.",
        ".5",
        "6e0",
    ),
    *(
        "nan",
        "NULL",
        "inf",
        "1e999",
        "12d",
        "0x10",
        "7,4",
        "<0.01",
        "1.2.3",
        "٣",
        "-",
        "\t6",
    ),
    *("6.5", "3000000000", '"a;b"', '"say ""6"""', "1234567890123456789"),
]
WINE_TYPES = ["Tinto", "Branco", "tinto", " Rosé, ", 'say "sec"', "", "\\"]
WINE_TYPES += ["two\nlines", "a\r\nb\rc"]
MODELS = ["logistic", "lda", "svm", "knn", "nn", "LDA", "árvore, nº 2"]
START_TIME = datetime(2024, 3, 1)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for each input table of the exact jobs."""
    rng = random.Random(seed)
    return {
        "red_files": generate_source_files(rng),
        "white_files": generate_source_files(rng),
        "wines": _generate_wines(rng),
        "new_wines": _with_duplicates(rng, _generate_measurements(rng)),
        "saved_models": _generate_saved_models(rng),
        "panel_grades": [
            (
                sample,
                rng.choice(["Tinto", "unknown", None]),
                rng.choice([None, 5, 6, 7, 9]),
            )
            for sample in range(150)
        ],
        "study_models": [
            (study, model, _random_params(rng, model))
            for study in range(5)
            for model in MODELS[:-1]
        ],
        "test_predictions": _with_duplicates(rng, _generate_test_predictions(rng)),
        "search_candidates": [
            (search, candidate, "nn", _random_params(rng, "nn"))
            for search in range(3)
            for candidate in range(4)
        ],
        "cv_predictions": _with_duplicates(rng, _generate_cv_predictions(rng)),
        "lineitem": _with_duplicates(rng, _generate_order_lines(rng)),
    }


def generate_source_files(rng: random.Random) -> list[tuple]:
    """Generate CSVs with reordered, missing, duplicate and unknown columns; one has most rows."""
    contents = [None, "", "\n\r\n", BOM, ";".join(HEADERS), "pH\n \n;\n3.1"]
    for n_lines in [2500, *(rng.randrange(1, 30) for _ in range(25))]:
        candidate_headers = [*HEADERS, "pH", "remark", "ALCOHOL", " density", ""]
        columns = rng.sample(candidate_headers, rng.randint(9, 17))
        lines = [
            ";".join(f'"{name}"' if rng.random() < 0.5 else name for name in columns)
        ]
        for _ in range(n_lines):
            n_fields = rng.choice([len(columns)] * 8 + [0, 3, len(columns) + 1])
            fields = [
                (
                    rng.choice(EDGE_CASE_FIELDS)
                    if rng.random() < 0.06
                    else str(rng.randint(3, 9))
                )
                for _ in range(n_fields)
            ]
            lines.append(lines[0] if rng.random() < 0.01 else ";".join(fields))
        newline = rng.choice(["\n", "\r\n"])
        prefix = rng.choice(["", BOM, newline, BOM + newline * 2])
        contents.append(prefix + newline.join(lines) + rng.choice(["", newline]))
    return [
        (i, f"{i}.csv", START_TIME, text)
        for i, text in enumerate([*contents, contents[-1]])
    ]


def _random_feature_value(
    rng: random.Random, missing_rate: float = 0.02
) -> float | None:
    if rng.random() < missing_rate:
        return rng.choice(MISSING_VALUES)
    return round(rng.lognormvariate(0, 1) - 0.5, rng.choice([0, 1, 9]))


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.sample(rows, len(rows) // 10) + [rows[7]] * (len(rows) // 2)
    return rng.sample(all_rows, len(all_rows))


def _generate_wines(rng: random.Random) -> list[tuple]:
    constants = [0.25] * len(FEATURES)
    return [
        (
            i * 7919 - 100_000,
            rng.choice(WINE_TYPES),
            *(
                constants
                if i % 3 == 0
                else [_random_feature_value(rng) for _ in FEATURES[1:]] + [0.25]
            ),
            rng.choice([None, -70_000, 0, 5, 6, 6, 7, 8, 2**31 - 1]),
        )
        for i in range(402)
    ]


def _generate_measurements(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.choice([0, rng.randrange(60), rng.randrange(60)]),
            START_TIME + timedelta(hours=i, microseconds=i),
            rng.choice([None, 99, 0, 0, 0, *range(8)]),
            None,
            *(_random_feature_value(rng, 0.01) for _ in FEATURES),
        )
        for i in range(300)
    ]


def _generate_saved_models(rng: random.Random) -> list[tuple]:
    def vector(*prefix):
        return [*prefix, *(rng.uniform(0.1, 1) for _ in FEATURES[len(prefix) :])]

    return [
        (
            0,
            "lda",
            vector(0.0, 2.0, 1e-12, 2 - 1e-12, 5e-324, -3.0),
            vector(),
            vector(0.0),
            vector(-1.0, -0.5),
            -0.5,
        ),
        (1, "lda", vector(NAN, None, -INF), vector(), vector(), vector(), 0.0),
        (2, "lda", vector()[:5], vector(), vector(), vector(), 0.0),
        (3, "lda", vector(), vector(), vector(INF), vector(), 0.0),
        (4, "logistic", vector(1e6), vector(), vector(), vector(), 0.0),
        (5, "logistic", vector(), vector(), vector(), None, None),
        (6, "logistic", None, None, None, vector(), 1.0),
        (7, "logistic", vector(), vector(), vector(-1.0), [0.0] * len(FEATURES), 0.0),
    ]


def _random_params(rng: random.Random, model: str) -> dict | None:
    grid = {
        "c": [0.125, 0.375, 1234.5, 0.004, None, NAN],
        "gamma": [0.0625, 0.01, INF],
        "n_neighbors": [3, 17, None],
        "hidden_layer_sizes": [[100, 50], [100], [], None],
    }
    return (
        None
        if model == "lda"
        else {name: rng.choice(values) for name, values in grid.items()}
    )


def _generate_test_predictions(rng: random.Random) -> list[tuple]:
    score_generators = [
        rng.random,
        lambda: 0.5 + rng.randrange(90) * 1e-15,
        lambda: rng.choice([-0.0, 0.0, 0.5, 1.0]),
        lambda: None,
        lambda: rng.choice([*MISSING_VALUES, -3.0, 1e300, rng.random()]),
        lambda: 0.5,
    ]
    return [
        (
            study,
            model,
            sample,
            rng.choice([0, 0, 0, 1, 1, 1, 1, None, 2]),
            score_generators[(study + model_idx) % len(score_generators)](),
            START_TIME + timedelta(minutes=rng.randrange(10**6)),
        )
        for study, n_samples in enumerate([160, 32, 32, 8, 3, 1, 1])
        for model_idx, model in enumerate(
            MODELS if study < 3 else rng.sample(MODELS, 2)
        )
        for sample in range(study, study + n_samples)
    ]


def _generate_cv_predictions(rng: random.Random) -> list[tuple]:
    """Generate cross-validation predictions with ties and failed folds.

    Candidates 1 and 2 make identical predictions, and candidate 0 fails one fold. In search 4,
    every candidate fails one fold.
    """
    rows = []
    for search in range(5):
        for sample in rng.sample(range(160), 40):
            fold = sample % 3
            predictions = [rng.randrange(2) for _ in range(3)]
            for candidate in range(4):
                failed = fold == candidate % 3 and (search == 4 or candidate == 0)
                prediction = None if failed else predictions[(candidate + 1) // 2]
                rows.append((search, candidate, fold, sample, prediction))
    return rows


def _generate_order_lines(rng: random.Random) -> list[tuple]:
    boundary_rows = [
        (-1, 1.0, price, 0.125, 0.0) for price in (99_999.9, 200_000.0, 0.1)
    ]
    return boundary_rows + [
        (
            rng.choice([0, rng.randrange(80), rng.randrange(80)]),
            _random_feature_value(rng),
            rng.uniform(0, 150_000),
            _random_feature_value(rng),
            _random_feature_value(rng),
        )
        for _ in range(400)
    ]
