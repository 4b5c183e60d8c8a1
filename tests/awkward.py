"""Generate a small test dataset with a high proportion of edge cases.

All data is synthetic, including the malformed JSON and CSV.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from hazemill.schemas import CLEAN_ROWS, SENSORS, TABLES
from tests.support import make_arrow_table

NAMES = [
    *[
        "İzmir - Liman",
        "IZMIR - Kordon",
        "ızmir - Gar",
        " İzmir  - Çarşı",
        "I\u0307zmir - Ev",
    ],
    *[
        "Van - Sahil - 2",
        "Van",
        "Van – Kale",
        " - Park",
        "",
        "NA",
        "null",
        " ",
        "#1 - Yol",
    ],
    *[
        'Muş - "Eski", Bina\\B',
        "Kars - Üst\r\nKat",
        "Kars\n - Alt\\",
        "\U0001f332 - Orman",
    ],
    *["\uff5e - Dalga", "\U0001f332" * 100, "Uzun - " + "y" * 93, None],
]
VALUES = [
    None,
    math.nan,
    0.0,
    -0.0,
    -5.0,
    -999.0,
    15.0,
    50.0,
    999.99,
    1000.0,
    1e7,
    1.005,
    1e-5,
]
DATES = [
    *[None, "", "pending", "2022-02-30T21:00:00Z", "31.12.2021 21:00", "2022-12-01"],
    *["2022-12-01T24:00:00Z", " 2022-12-01T21:00:00Z", "2022-12-01T21:00:00Z\n"],
    *["2015-11-08T00:30:00Z", "2015-11-08T01:30:00Z", "2016-03-27T01:00:00Z"],
    *[
        "2022-03-12T23:30:00Z",
        "2022-12-01T10:00:00.999999999-00:30",
        "2022-12-01T21:00:00+0300",
    ],
]
ZONES = [
    None,
    "unknown",
    "UTC",
    "Asia/Kolkata",
    "Europe/Nowhere",
    "asia/tbilisi",
    "+03:00",
    "EET",
]
CENTRES = [(41.0, 29.0), (41.0, 29.07), (0.0, 180.0), (89.99, 10.0), (-33.0, -70.0)]
START = datetime(2022, 11, 20)


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.names = {station: NAMES[station % len(NAMES)] for station in range(1, 161)}
        skewed_placements = [(sensor, 1) for sensor in range(1000, 1012)]
        self.placements = skewed_placements + [
            (station * 10, station) for station in self.names
        ]

    def sometimes(self, default, edge_cases=(None,), share=0.05):
        return self.pick(edge_cases) if self.random.random() < share else default

    def value(self):
        return self.sometimes(
            round(self.random.lognormvariate(3.7, 0.6), 1), VALUES, 0.12
        )

    def position(self, station):
        is_clustered = station % 8 > 1
        latitude, longitude = CENTRES[
            station % 2 if is_clustered else station % len(CENTRES)
        ]
        stddev = self.pick([0.0, 1e-7, 0.003, 0.003]) if is_clustered else 0.04
        latitude = min(90.0, latitude + self.random.gauss(0, stddev))
        return latitude, (longitude + self.random.gauss(0, stddev) + 180) % 360 - 180

    def date_text(self, local_time):
        utc = local_time - timedelta(hours=3)
        variants = [
            f"{utc:%FT%T}Z",
            f"{utc}",
            f"{local_time:%FT%T}+03:00",
            f"{utc:%FT%T}.75Z",
        ]
        return self.sometimes(self.pick(variants), DATES, 0.1)

    def measurement(self, days=40):
        sensor, station = self.pick(self.placements[:20])
        return sensor, station, START + timedelta(days=self.random.randrange(days))

    def stations(self):
        for station in [*self.names, *self.random.sample(sorted(self.names), 20)]:
            edge_case_coords = [
                (None, 1.0),
                (-999.0, -999.0),
                (math.nan, 2.0),
                (0.0, -180.0),
            ]
            coords = self.sometimes(self.position(station), edge_case_coords)
            yield self.sometimes(station), self.names[station], "İl", self.pick(
                ZONES
            ), *coords

    def sensors(self):
        for sensor, station in self.placements + self.placements[:20:3]:
            parameter = self.sometimes("pm10", ["PM10", "pm10 ", "no2", None], 0.2)
            ids = self.sometimes(sensor), self.sometimes(station, [None, 2])
            name = self.sometimes(self.names[station], NAMES, 0.3)
            yield ids[0], parameter, self.sometimes("µg/m³"), ids[1], name, self.pick(
                NAMES
            ), "NA"

    def readings(self):
        keys = [
            (*pair, START + timedelta(days=n))
            for pair in self.placements
            for n in range(42)
        ]
        for sensor, station in self.placements[10:16]:
            start = datetime(2015 + station % 3, 10, 1)
            keys += [
                (sensor, station, start + timedelta(days=n)) for n in range(0, 1900, 4)
            ]
        keys += self.random.sample(keys, 600) + [keys[3]] * 200
        self.random.shuffle(keys)
        edge_case_times = [
            None,
            datetime(2022, 3, 13, 2, 30),
            datetime(2022, 12, 24, 23, 59, 59, 999999),
        ]
        for index, (sensor, station, time) in enumerate(keys):
            value = {50: 0.0, 60: 33.3, 70: self.sometimes(7.0)}.get(
                sensor, self.value()
            )
            yield (
                index * 3 - 100,
                self.sometimes(sensor, share=0.01),
                self.sometimes(station, [None, 999, -7], 0.02),
                self.sometimes(self.names[station], NAMES, 0.02),
                value,
                self.sometimes(time, edge_case_times, 0.005),
            )

    def clean_rows(self, count=600):
        for _ in range(count):
            sensor, station, time = self.measurement(60)
            name = self.sometimes(self.names[station], [*NAMES, "x" * 101], 0.2)
            value = 33.3 if sensor == 60 else self.value()
            yield self.sometimes(sensor), self.sometimes(station), name, self.sometimes(
                time
            ), value

    def daily_rows(self):
        for _ in range(900):
            sensor, station, time = self.measurement(50)
            value = 33.3 if sensor == 60 else self.value()
            summary = [
                self.sometimes(default, VALUES, 0.2)
                for default in (value, 900.0, 0.5, 2.0)
            ]
            ids = self.sometimes(sensor, [None, 77]), self.sometimes(station)
            yield *ids, "İl", "TR", self.date_text(time), value, *summary

    def live_feed(self):
        for delivery_id in self.random.sample(range(5000), 700):
            sensor, station, time = self.measurement()
            delay = self.sometimes(self.pick([24, 30]), [69, 70, 300, -900], 0.15)
            time += timedelta(days=40 if delay < 0 else 0)
            ids = self.sometimes(sensor, [None, 77]), self.sometimes(station)
            value = self.sometimes(self.value(), [10.0, 20.0, 60.0], 0.5)
            yield delivery_id, time + timedelta(hours=delay), *ids, self.date_text(
                time
            ), value

    def gappy(self, **fields):
        with_nulls = {name: self.sometimes(value) for name, value in fields.items()}
        return {
            name: value
            for name, value in with_nulls.items()
            if self.random.random() > 0.05
        }

    def answer(self, results):
        body = json.dumps(
            {"meta": {}, "results": results}, ensure_ascii=self.pick([True, False])
        )
        malformed = [
            None,
            "",
            "{}",
            '{"results": null}',
            body[:-1],
            body[:-2],
            f"{body} x",
            body * 2,
        ]
        fetched_at = START + timedelta(hours=self.random.randrange(4))
        return (
            fetched_at,
            self.sometimes(200, [None, 429], 0.1),
            self.sometimes(body, malformed, 0.2),
        )

    def station_pages(self):
        for response_id in range(60):
            results = []
            for station in self.random.choices(
                [*range(1, 12), 500], k=self.random.randrange(5)
            ):
                coords = dict(zip(("latitude", "longitude"), self.position(station)))
                fields = {
                    "id": station,
                    "name": self.names.get(station),
                    "locality": "İl",
                }
                coords = self.sometimes(coords, [{}])
                results.append(
                    self.gappy(**fields, timezone=self.pick(ZONES), coordinates=coords)
                )
            yield response_id, response_id % 7, *self.answer(
                [self.sometimes(r) for r in results]
            )

    def station_details(self):
        for response_id in range(24):
            station = response_id % 12 + 1
            sensors = [
                self.gappy(id=sensor, parameter=self.gappy(name="pm10", units="µg/m³"))
                for sensor, sensor_station in self.placements
                if sensor_station == station
            ]
            name = self.pick(NAMES)
            names = {
                "name": name if response_id % 2 else "NA",
                "locality": self.pick(NAMES),
            }
            result = self.gappy(
                id=station, **names, country={"code": "NA"}, sensors=sensors
            )
            yield response_id, station, *self.answer(
                [result] * self.sometimes(1, [0, 2], 0.2)
            )

    def day_pages(self):
        for response_id in range(150):
            sensor, _, time = self.measurement()
            days = [
                self.gappy(
                    value=self.pick([0, 12, 55.5, 1200]),
                    period={"datetimeFrom": self.gappy(utc=self.date_text(time))},
                    summary=self.gappy(avg=1.5, max=2, min=1, sd=0.5),
                )
                for _ in range(self.random.randrange(3))
            ]
            yield response_id, sensor, self.pick([0, 1, 1, 2, 2, 3, 5]), *self.answer(
                days
            )

    def stage_files(self):
        edge_case_cells = [
            "NA",
            "",
            "101.0",
            "101.5",
            "-3",
            "12,5",
            " 7",
            "1e3",
            "9" * 20,
            "Infinity",
        ]
        edge_case_cells += ["2022-02-30 00:00:00", "2022-02-03", "nan", ".5", "5."]
        for file_id in range(60):
            stage = self.pick(["sensors", "clean", "clean", "daily"])
            schema = SENSORS if stage == "sensors" else CLEAN_ROWS
            rows = list(self.sensors() if stage == "sensors" else self.clean_rows(15))
            num_columns = len(schema) - self.sometimes(0, [1, 2], 0.2)
            column_order = self.random.sample(range(len(schema)), num_columns)
            header = [schema.names[index] for index in column_order]
            unnormalized_header = [
                f" {name.replace('_', ' ').title()} " for name in header
            ]
            buffer = io.StringIO()
            quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            writer = csv.writer(
                buffer, lineterminator=self.pick(["\n", "\r\n"]), quoting=quoting
            )
            writer.writerow(
                [*self.sometimes(header, [unnormalized_header], 0.25), "a, note"]
            )
            for row in rows[: self.pick([0, 15, 15])]:
                cells = [
                    self.sometimes(row[index], edge_case_cells)
                    for index in column_order
                ]
                writer.writerow(
                    self.sometimes(cells, [[], cells[:2], [*cells, "x", "y"]], 0.2)
                )
            content = self.pick(["", chr(0xFEFF)]) + buffer.getvalue()
            yield file_id, stage, self.sometimes(
                content, [None, "", content.rstrip()], 0.2
            )


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    generator = _EdgeCaseGenerator(seed)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(getattr(generator, name)(), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in TABLES.items():
        pq.write_table(make_arrow_table([], schema), output_dir / f"{name}.parquet")
    return str(output_dir)
