"""Small edge-case tables for the tests. All data is synthetic, including the malformed text."""

import json
from datetime import date, datetime, timedelta

import numpy as np

from gaugeloom.domain import MEASURES
from tests.support import day, midnight

NOW = datetime(2019, 1, 1)
N_DAYS = 2922

(
    WELL,
    RIVER,
    FROZEN_RIVER,
    BUSY_RIVER,
    ONE_DAY,
    NO_BODY,
    NO_DATA,
    FROZEN_WELL,
    PATCHY_WELL,
) = range(1, 10)


def make_store_tables():
    rng = np.random.default_rng(7)
    rain = (rng.gamma(0.4, 8, N_DAYS) * (rng.random(N_DAYS) < 0.5)).round(1)
    weather = {name: rng.normal(10, 4, N_DAYS).round(1) for name in MEASURES}
    weather |= {
        "precipitation": rain,
        "snow_accumulation": np.zeros(N_DAYS),
        "snow_depth": np.full(N_DAYS, 0.1),
    }
    weather["day_time"] = rng.integers(30_000, 55_000, N_DAYS)

    def make_weather_row(location_id, day_index, observed_at, **overrides):
        values = {name: series[day_index].item() for name, series in weather.items()}
        return (
            {"location_id": location_id, "observed_at": observed_at}
            | values
            | overrides
        )

    def make_readings(station_id, archive, levels, days=range(N_DAYS)):
        column = "altitude" if archive == "ground" else "level"
        return [
            {
                "archive": archive,
                "station_id": station_id,
                "measured_on": day(i),
                "flow": 1.5,
                column: levels[i],
            }
            for i in days
        ]

    runoff = np.convolve(rain, 0.7 ** np.arange(20))[:N_DAYS]
    river_levels = (100 + 2 * runoff + rng.normal(0, 1.5, N_DAYS)).round()
    well_levels = (280 + 0.02 * runoff + rng.normal(0, 0.02, N_DAYS)).round(2)
    sparse_days = [
        i
        for i in range(3, 1500)
        if i not in (4, 5) and i % 97 > 2 and not 700 < i < 900
    ]
    noon = timedelta(hours=12)
    return {
        "locations": [
            ("Upper Hill", 46.0, 14.0),
            ("Lower Hill", 45.5, 13.5),
            ("Weir (Alder)", 46.1, 14.1),
        ],
        "water_bodies": [
            ("ground", 1, "Alder"),
            ("surface", 1, "Alder"),
            ("surface", 2, "Birch"),
            ("ground", 2, "Cedar"),
            ("surface", 77, "Empty"),
        ],
        "stations": [
            ("ground", 1, 3, "Well"),
            ("surface", 2, 3, "Weir"),
            ("surface", 2, 3, "Frozen weir"),
            ("surface", 3, 0, "Busy weir"),
            ("surface", 3, 88, "One day"),
            ("surface", 66, 3, "No body"),
            ("ground", 1, 3, "No data"),
            ("ground", 1, 3, "Frozen well"),
            ("ground", 4, 3, "Patchy well"),
        ],
        "measurements": [
            *make_readings(WELL, "ground", well_levels),
            *make_readings(RIVER, "surface", river_levels),
            *make_readings(RIVER, "surface", river_levels + 5, [40, 41]),
            *make_readings(RIVER, "surface", [None] * N_DAYS, [41, 42]),
            *make_readings(FROZEN_RIVER, "surface", np.full(N_DAYS, 25.0)),
            *(
                row
                for i in range(8)
                for row in make_readings(
                    BUSY_RIVER, "surface", river_levels + i, sparse_days
                )
            ),
            *make_readings(ONE_DAY, "surface", river_levels, [0]),
            *make_readings(NO_BODY, "surface", river_levels, range(-20, 600)),
            *make_readings(FROZEN_WELL, "ground", np.full(N_DAYS, 280.1)),
            *make_readings(PATCHY_WELL, "ground", well_levels, sparse_days),
            *make_readings(99, "surface", river_levels, [5, 5, 9]),
            {
                "archive": "ground",
                "station_id": 98,
                "measured_on": day(N_DAYS + 3),
                "level": 12.0,
            },
        ],
        "daily_weather": [
            *(
                make_weather_row(1, i, midnight(i) - timedelta(hours=i % 3))
                for i in range(N_DAYS)
            ),
            *(
                make_weather_row(2, i, midnight(i))
                for i in range(1400)
                if i % 211 != 100
            ),
            make_weather_row(2, 0, midnight(10) + noon),
            make_weather_row(2, 1, midnight(13) + noon),
            make_weather_row(2, 2, midnight(16) + noon + timedelta(microseconds=1)),
            make_weather_row(2, 3, midnight(N_DAYS)),
            *(
                make_weather_row(
                    2, i, midnight(i), temperature_min=None, sun_duration=None
                )
                for i in range(300, 420)
            ),
            make_weather_row(2, 30, None),
            make_weather_row(55, 30, midnight(30)),
        ],
    }


def select(name, *options):
    options_html = "".join(
        f'<option value="{value}">\t{text} </option>' for value, text in options
    )
    return f'<select id="x"\n name="{name}">{options_html}</select>'


def archive_pages():
    years = select("p_od_leto", ("2017", "2017"), ("2009", "2009"))
    bodies = select(
        "p_vodotok",
        ("Gone", "?"),
        ("Al\\der", "a"),
        ("Birch", "b"),
        ("Al\\der", "again"),
        ("Bare", "c"),
    )
    decoys = '<select data-name="p_postaja"><option value="0">decoy</option></select><SELECT name="p_postaja"></SELECT>'
    empty_value_select = '<select name="p_postaja"><option>pick</option>'
    empty_value_select += (
        '<option\nclass="a" value="" selected>\n&amp;\n</option></select>'
    )
    pages = [
        (1, "surface", None, None, select("p_vodotok", ("Old", "stale fetch"))),
        (1, "surface", None, None, bodies + select("p_vodotok", ("Second", "list"))),
        (
            1,
            "surface",
            "Al\\der",
            None,
            decoys
            + select(
                "p_postaja",
                ("11", "first"),
                ("12", 'Say "š"'),
                ("11", "last"),
                ("13", "x"),
            ),
        ),
        (1, "surface", "Al\\der", "11", years),
        (1, "surface", "Al\\der", "12", years),
        (1, "surface", "Al\\der", "13", years[:-9]),
        (1, "surface", "Birch", None, select("p_postaja", ("11", "twice"))),
        (1, "surface", "Birch", "11", years),
        (1, "surface", "Bare", None, None),
        (1, "ground", None, None, select("p_vodotok", ("Cedar", "c"))),
        (1, "ground", "Cedar", None, select("p_postaja", ("21", "well"))),
        (1, "ground", "Cedar", "21", years + empty_value_select),
        (2, "ground", None, None, "<h1>Busy</h1>"),
    ]
    return [(*page[:4], NOW, page[4]) for page in pages]


HOURS = [
    {
        "temperature": 1.5,
        "precipIntensity": 2,
        "precipProbability": 0.5,
        "humidity": "0.9",
        "icon": {"a": [1]},
    },
    {
        "temperature": -2.5e0,
        "precipAccumulation": 3,
        "precipType": "snow",
        "precipIntensity": 9,
        "precipProbability": 1,
    },
    {
        "temperature": True,
        "precipAccumulation": 4,
        "precipType": "Snow",
        "precipIntensity": 1,
        "precipProbability": 0.25,
    },
    {
        "temperature": None,
        "precipAccumulation": 5,
        "precipIntensity": "1",
        "precipProbability": 1,
        "pressure": "NaN",
    },
]


def make_forecast_page(
    sunrise="6:05am", sunset=" 12:30pm ", hours=json.dumps(HOURS), zone=-3
):
    return f"""<script>var tz_offset = 9;</script><span class="time">1:00am</span>
        <img src="/images/sunrise.png" width="28" height="30" /><span class="time">{sunrise}</span>
        <img src="/images/sunset.png" width="28" height="30" />\n<span class="time">{sunset}</span>
        <div class="precipAccum swap"><span class="label swip">SNOW</span> <span class="num swip"> 0.2</span>
        <span class="unit swap"></span></div>
        <script>var tz_offset = 5; var hours = {hours},
        startHour = 0, forecastTime = 1500000000, tz_offset = {zone};</script>"""


def forecast_pages():
    pages = [
        ("new", date(2016, 12, 30), make_forecast_page()),
        ("new", date(2016, 12, 31), make_forecast_page(hours="[]")),
        ("new", date(2017, 1, 1), make_forecast_page()),
        ("new", date(2017, 1, 1), make_forecast_page()[:-20]),
        ("new", date(2018, 5, 5), make_forecast_page(sunrise="12:05am", zone=2)),
        ("new", date(2018, 5, 6), make_forecast_page(sunrise="6:05 am")),
        ("new", date(2018, 5, 7), make_forecast_page(hours='[{"a": 1},]')),
        ("new", date(2018, 5, 8), make_forecast_page(hours='{"a": 1}')),
        ("new", date(2018, 5, 9), None),
        ("46.0-14.0", date(2010, 1, 3), make_forecast_page()),
        ("today", date(2019, 1, 10), make_forecast_page()),
    ]
    return [(site, forecast_date, NOW, html) for site, forecast_date, html in pages]


WEATHER_SITES = [
    (
        "46.0-14.0",
        "forecast",
        "Upper Hill",
        46.0,
        14.0,
        "surface",
        ["Alder", "Birch", None, "Alder"],
        ["2010-01-03"],
    ),
    ("45.5-13.5", "sensor", "Mast", 45.5, 13.5, "surface", ["Birch", "birch "], None),
    (
        "new",
        "forecast",
        "New Hill",
        1.0,
        2.0,
        "surface",
        ["Birch", "Žar"],
        ["2016-12-30:2017-01-02", "2018-05-05"],
    ),
    (
        "new",
        "forecast",
        "New Hill (top)",
        1.1,
        2.1,
        "ground",
        ["Cedar"],
        ["2018-05-05:2018-05-06", "2016-12-31"],
    ),
    (
        "new",
        "forecast",
        "New Hill",
        1.0,
        2.0,
        None,
        ["Alder"],
        ["2018-05-07", "2018-02-30"],
    ),
    ("bad", "forecast", "Bad", 3.0, 4.0, "ground", [], ["2018-05-07:2018-05-06"]),
    (
        "bad",
        "forecast",
        "Bad",
        3.0,
        4.0,
        "ground",
        None,
        ["2018-5-7", None, "2018-01-01:2018-01-02:2018-01-03"],
    ),
    ("today", "forecast", "Today", 5.0, 6.0, None, None, []),
]


def landed_files():
    def make_catalog_entry(folder, **names):
        return {
            "dir": folder,
            "stations": {
                code[1:]: {"name": name, "min_year": "1", "max_year": "2"}
                for code, name in names.items()
            },
        }

    def make_year_json(**days):
        return json.dumps(
            {
                f"2010-01-0{key[1]}": {"sunrise_time": 10, "sunset_time": 70} | value
                for key, value in days.items()
            }
        )

    first_catalog = {
        "surface": {
            "Alder": make_catalog_entry("1", s2="Vi[ka", s3="TRE[NJA 2", s40="x"),
            "Small": make_catalog_entry("2", s2="y"),
        }
    }
    second_catalog = {
        "surface": {
            "Early": make_catalog_entry("3", s41="a", s42="b"),
            "Birch": make_catalog_entry("4", s41="[ 12", s43="c"),
        },
        "ground": {"Cedar": make_catalog_entry("1", s1="Well", s44="Header only")},
    }
    river_csv = (
        '\N{BYTE ORDER MARK}Dan;"a; b";VODOSTAJ 7h;vodostaj 19h;Pretok\r\n'
        '10.02.2010;"say ""x; y""";  "-3.5" ;9;1.5\r\n5.1.2019;;7\r\n\r\n5.1.2019;;8;;;extra\r\n6.1.2019;; ;9;\r\n'
        "31.2.2019;;1\r\n7.1.19;;1\r\n2019-01-07;;1\r\n7.1.2019;;12,5\r\n"
        "7.1.2019;;1;;n/a\r\n7.1.2019;;1e3\r\n8.1.2019;;;;\t2 "
    )
    timestamp = 1262476800
    sensor_records = [
        {
            "LastUpdatedEpoch": timestamp * 1000 + 500,
            "Percipitation": 1,
            "TemperatureAvg": "3",
            "cloudcover": 5,
        },
        {
            "LastUpdatedEpoch": timestamp * 1000 + 1500,
            "Percipitation": 2.5,
            "Snow_blanket": None,
        },
        {"LastUpdatedEpoch": "1", "Percipitation": 3},
        7,
        None,
        {"LastUpdatedEpoch": 1.6e12, "Sun_duration": False, "TemperatureMax": 30},
    ]
    files = [
        ("water_catalog", "water/data-1.json", json.dumps(first_catalog)),
        ("water_catalog", "water/data-2.json", json.dumps(second_catalog)),
        (
            "water_catalog",
            "water/data-3.json",
            json.dumps(
                {"ground": {"Lost": make_catalog_entry("1", s1="a", s2="b", s3="c")}}
            )[:-1],
        ),
        (
            "station_csv",
            "water/raw/surface/1/2.csv",
            "Datum;vodostaj\n1.1.2019;1\n5.1.2019;2\n",
        ),
        ("station_csv", "water/raw/surface/1/2.csv", river_csv),
        (
            "station_csv",
            "water/raw/surface/2/2.csv",
            "Datum;pretok;nivo\n8.1.2019;4;5\n",
        ),
        (
            "station_csv",
            "water/raw/surface/1/3.csv",
            "Datum;vodostaj;pretok\n2.1.2010;25;1.5",
        ),
        ("station_csv", "water/raw/surface/4/41.csv", "Datum;vodostaj\n2.1.2010;25"),
        ("station_csv", "water/raw/surface/3/42.csv", "Datum;nivo\n2.1.2010;25"),
        ("station_csv", "water/raw/surface/4/43.csv", None),
        ("station_csv", "water/raw/surface/4/45.csv", ""),
        (
            "station_csv",
            "water/raw/ground/1/1.csv",
            "Datum;nivo ali vodostaj;pretok\n1.6.2018;280.5;9\n",
        ),
        ("station_csv", "water/raw/ground/1/44.csv", "Datum;NIVO"),
        (
            "weather_year",
            "weather/raw/46.0-14.0/2010.json",
            make_year_json(d9={"time": timestamp, "hourly": HOURS}),
        ),
        (
            "weather_year",
            "weather/raw/46.0-14.0/2010.json",
            make_year_json(
                d3={"time": timestamp - 3600, "hourly": HOURS},
                d4={
                    "time": timestamp + 43200,
                    "hourly": HOURS[:1] * 2,
                    "sunrise_time": None,
                },
                d5={"time": timestamp, "hourly": []},
                d6={"time": None, "hourly": [{}]},
            ),
        ),
        (
            "weather_year",
            "weather/raw/stray/2010.json",
            make_year_json(d1={"time": timestamp, "hourly": HOURS}),
        ),
        (
            "weather_year",
            "weather/raw/stray/2011.json",
            make_year_json(d1={"time": timestamp, "hourly": HOURS})[:-1],
        ),
        ("weather_year", "weather/raw/stray/2012.json", None),
        ("weather_year", "weather/raw/stray/2013.json", "{}"),
        ("sensor_feed", "weather/raw/45.5-13.5.json", json.dumps(sensor_records)),
        ("sensor_feed", "weather/raw/object.json", json.dumps(sensor_records[0])),
        (
            "sensor_feed",
            "weather/raw/trailing.json",
            json.dumps(sensor_records) + " <html>",
        ),
        ("sensor_feed", "weather/raw/empty.json", "[]"),
    ]
    return [(kind, path, NOW, text) for kind, path, text in files]


STATION_SHEET = [
    ("2", "Weir", "Alder", 46.1, 14.1),
    ("3", None, "Alder", 46.2, 14.2),
    ("4", "Busy", None, 46.3, 14.3),
    ("5", "No position", "Birch", float("nan"), 14.0),
    ("5", "Too late", "Birch", 46.0, 14.0),
    (" 6", "Padded", "Birch", 46.0, 14.0),
    ("41", "Half", "Birch", 46.0, None),
    ("500", "Unknown", "Birch", 46.0, 14.0),
    (None, "No code", "Birch", 46.0, 14.0),
]


def weather_hours():
    def make_reading(reading_id, hour, payload, delay_hours=1, location_id=1):
        observed_at = datetime(2018, 2, 17) + timedelta(hours=hour)
        sent_at = observed_at + timedelta(hours=delay_hours)
        return {
            "reading_id": reading_id,
            "location_id": location_id,
            "observed_at": observed_at,
            "sent_at": sent_at,
            "payload": payload,
        }

    readings = [
        *(
            make_reading(i, 11 * i, json.dumps(observation))
            for i, observation in enumerate(HOURS)
        ),
        make_reading(10, 2, '{"temperature": 9}', delay_hours=24),
        make_reading(11, 3, '{"temperature": 99}', delay_hours=24.001),
        make_reading(12, 4, '{"temperature": 99'),
        make_reading(13, 5, '[{"temperature": 99}]'),
        make_reading(14, 6, None),
        make_reading(15, 7, "null"),
        make_reading(16, 8, ""),
        make_reading(17, 100, "{}", location_id=2),
    ]
    return readings + readings[::2] + readings[5:6]


def config(**overrides):
    return {
        "name": "trial",
        "water_type": "ground",
        "sensors": [str(WELL)],
        "date_from": "2010-01-01",
        "date_to": "2017-12-31",
        "features": ["precipitation", "temperature_avg"],
        "max_average": 3,
        "max_shift": 4,
        "ml_methods": {"reg": ["linear"]},
        "eval_methods": {"reg": ["r2_score"], "cls": []},
        "fs_method": {"name": "k_best", "params": {"k": 6}},
        "hpo_method": None,
        "cv_method": "time_series",
        "dis_method": "quantile",
        "horizon": [2],
        "random_seed": 5,
    } | overrides


def experiment_runs():
    def make_fold(predicted, actual, levels, r2=None, **extra):
        modelling = {
            "modelling_time": 2,
            "predicting_time": 0.5,
            "y_pred": predicted,
            "y_test": actual,
            "ya_test": levels,
        }
        return {"modelling": modelling | extra} | (
            {} if r2 is None else {"evaluation": {"r2_score": r2}}
        )

    reg_fold = make_fold(
        [1, -1, 0.5, 2], [1, -2, 1, 1], [280.1, 278.1, 279.1, 280.1], 0.5
    )
    methods = {
        "linear": {
            "cv": {
                "2": reg_fold,
                "10": make_fold([1, 2, 3], [0.1, 0.1, 0.1], [5, 5, 5], -1),
                "11": {},
            }
        },
        "Linear": {
            "feature_selection": {"selected": list("abcd")},
            "cv": {"1": reg_fold, "2": {"evaluation": {"r2_score": 1}}},
        },
        "unfinished": {},
    }
    cls_fold = make_fold(
        [0, 3, 3, 1],
        [0, 1, 2, 1],
        [1, 2, 3, 4],
        y_pred_reg=[-1, 2, 2, 0],
        y_test_reg=[-1, 0, 1, 0],
    )
    ml_types = {
        "reg": {
            "horizons": {
                "1": {
                    "feature_selection": {"selected": ["a", "b"]},
                    "methods": methods,
                },
                "3": {"methods": methods},
            }
        },
        "cls": {
            "bins": [0, 1],
            "horizons": {"2": {"methods": {"knn": {"cv": {"1": cls_fold}}}}, "4": {}},
        },
    }
    results = json.dumps(
        {
            "time": 1,
            "sensors": {
                "7": {"types": ml_types},
                "8": {"missing_values": {"level": 3}},
            },
        }
    )
    payloads = [
        results,
        results[:-1],
        results.replace("[1, -1,", "[1,, -1,"),
        "{}",
        "",
        None,
    ]
    return [
        (NOW, json.dumps([config()]) if payload is None else None, payload)
        for payload in payloads
    ]


def make_all_tables():
    return make_store_tables() | {
        "archive_pages": archive_pages(),
        "forecast_pages": forecast_pages(),
        "weather_sites": WEATHER_SITES,
        "landed_files": landed_files(),
        "station_sheet": STATION_SHEET,
        "weather_hours": weather_hours(),
        "experiment_runs": experiment_runs(),
    }
