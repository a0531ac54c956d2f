"""A four-session, five-item example that pins the awkward semantics.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

from clickrank import schemas

TS = "2019-10-{day:02d}T{time}-0400"


def ev(kind, info, day, time):
    return (info, TS.format(day=day, time=time), kind)


TRAIN = [
    (0, [ev("view", "2", 1, "10:00:00.900"), ev("search", "CELULAR", 1, "10:00:10.100"),
         ev("view", "2", 2, "10:00:40.000"), ev("view", "1", 2, "22:00:40.000")], 1),
    (1, [ev("view", "3", 1, "09:00:00.000"), ev("view", "4", 1, "09:01:00.000")], 3),
    (2, [ev("search", "mesa", 1, "08:00:00.000"), ev("search", "MESA azul xyz", 1, "08:00:05.000")], 3),
    (3, [], 5),
]

CATALOG = [
    (1, "Celular Azul", "MLB-PHONES", "MLB1", 100.0, "new"),
    (2, "celular azul", "MLB-PHONES", "MLB1", 300.0, "used"),
    (3, "Mesa Azul", "MLB-TABLES", "MLB2", 50.0, "new"),
    (4, "Mesa Roja", "MLM-TABLES", "MLM2", 80.0, "new"),
    (5, "Xyz", None, "MLB3", None, None),
]

WORDS = [("pt", "celular", [1.0, 0.0]), ("pt", "mesa", [0.0, 1.0]), ("pt", "azul", [1.0, 1.0])]


def write_example(spark, folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    tables = {
        "train_sessions": (TRAIN, schemas.TRAIN_SESSIONS),
        "test_sessions": ([(s, h) for s, h, _ in TRAIN], schemas.TEST_SESSIONS),
        "item_catalog": (CATALOG, schemas.CATALOG),
        "word_vectors": (WORDS, schemas.WORD_VECTORS),
        "session_risk": ([(0, 0.5), (1, None)], schemas.SESSION_RISK),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
