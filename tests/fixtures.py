"""A tiny hand-made clinic data set (all rows are invented for the tests): three sites, a few patients, and the odd
rows that the jobs must handle (an exported copy of a person, a voided name, an encounter away from the home
location, a booked date left empty, a blank phone)."""

from __future__ import annotations

import datetime as dt

from carebridge.schemas import SOURCE_SCHEMAS
from carebridge.sources.tables import SourceTables

D = dt.date
T = dt.datetime


def golden_tables(spark) -> SourceTables:
    rows = {
        "clinic_location": [
            (1, "a", "Loc A", "Centro de SaÃºde A", "loc-a-1", 0),
            (9, "a", "Other A", None, "loc-a-9", 0),
            (2, "b", "loc b  ", None, "loc-b-2", 1),
            (1, "c", "Loc C", None, "loc-c-1", 0),
        ],
        "global_property": [
            ("default_location", "a", "Loc A"),
            ("default_location", "b", "LOC B"),
            ("application.name", "c", "x"),
        ],
        "concept_name": [(500, "a", 5041, "Causa", "pt"), (501, "a", 5041, "Cause", "en")],
        "encounter_form": [(7, "a", "Ficha")],
        "person": [
            (1, "a", "a-p1", "F", D(1990, 9, 1), 0, 0, 0, T(2020, 1, 1)),
            (1, "a", "a-p1", "F", D(1990, 9, 1), 0, 0, 0, T(2020, 1, 1)),
            (2, "a", "a-p2", "M", D(1980, 4, 1), 0, 0, 0, T(2020, 1, 1)),
            (3, "a", "a-p3", "F", D(2000, 1, 1), 0, 0, 0, T(2020, 1, 1)),
            (1, "b", "b-p1", "M", D(2010, 1, 1), 0, 0, 0, T(2020, 1, 1)),
        ],
        "person_name": [
            (1, "a", 1, "Old", None, "Name", 0, 1),
            (2, "a", 1, "Ana", None, "Teste", 1, 0),
            (3, "a", 1, "Outra", None, "Teste", 0, 0),
        ],
        "person_address": [],
        "patient_identifier": [(1, "a", 1, "X-1", 2, 0)],
        "person_attribute": [(1, "a", 3, 9, "840000000", 0), (2, "a", 3, 9, "  ", 0)],
        "encounter": [
            (10, "a", 1, 6, T(2021, 1, 10), 1, None, 0, T(2021, 1, 10)),
            (11, "a", 1, 18, T(2022, 2, 2), 1, None, 0, T(2022, 2, 2)),
            (12, "a", 1, 18, T(2022, 2, 2), 9, None, 0, T(2022, 2, 2)),
            (13, "a", 2, 53, T(2020, 6, 1), 1, None, 0, T(2020, 6, 1)),
            (14, "a", 2, 6, T(2022, 2, 1), 1, None, 0, T(2022, 2, 1)),
            (15, "a", 3, 18, T(2022, 4, 1, 9), 1, None, 0, T(2022, 4, 1, 9)),
            (16, "a", 1, 13, T(2021, 7, 1), 1, None, 0, T(2021, 7, 1)),
            (10, "b", 1, 18, T(2022, 3, 15), 2, None, 0, T(2022, 3, 15)),
        ],
        "obs": [
            (1, "a", "o1", 1, 10, 1255, T(2021, 1, 10), 1256, None, None, None, None, 0, T(2021, 1, 10)),
            (2, "a", "o2", 1, 11, 5096, T(2022, 2, 2), None, None, T(2022, 3, 4), None, None, 0, T(2022, 2, 2)),
            (3, "a", "o3", 2, 13, 1190, T(2020, 6, 1), None, None, T(2015, 5, 5), None, None, 0, T(2020, 6, 1)),
            (4, "a", "o4", 2, 14, 1410, T(2022, 2, 1), None, None, T(2022, 3, 3), None, None, 0, T(2022, 2, 1)),
            (5, "a", "o5", 3, 15, 5096, T(2022, 4, 1, 9), None, None, None, None, None, 0, T(2022, 4, 1, 9)),
            (6, "a", "o6", 1, 16, 856, T(2021, 7, 1), None, None, None, 1000.0, None, 0, T(2021, 7, 1)),
            (7, "a", "o7", 1, 16, 1305, T(2021, 7, 1), 23814, None, None, None, None, 0, T(2021, 7, 1)),
            (8, "a", "o8", 2, None, 5002, T(2022, 3, 20), 5041, 500, None, None, None, 0, T(2022, 3, 20)),
        ],
        "patient_program": [
            (1, "a", "pp-1", 2, 2, T(2020, 6, 1), None, 1, 0, [
                (1, 6, D(2020, 6, 1), D(2022, 3, 20), 0),
                (2, 10, D(2022, 3, 20), None, 0),
            ]),
        ],
    }
    frames = {name: spark.createDataFrame(data, SOURCE_SCHEMAS[name]) for name, data in rows.items()}
    return SourceTables(spark, None, frames)
