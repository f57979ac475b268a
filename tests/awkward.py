"""A small input dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the deliberately corrupted values and files.
"""

import random
from datetime import timedelta, timezone

from gridtally.sources.layouts import DOMAINS, EXTRACTS, MARKET, PRICES, VOLUMES
from gridtally.vocabulary import REVISIONS, SERIES_FILTERS, SYSTEM_IMBALANCE
from tests.builders import HOUR, PRAGUE, Inputs, at

ZONES = ("Z", ' žlutá, "B";\n2 ')

BAD_TIMES = (
    None,
    "",
    "NaT",
    "2023-02-30 10:00:00+01:00",
    "2023-01-01 24:00:00",
    "2023-01-01 10:00:60Z",
    "2023-01-1  10:00:00+01:00",
    "2023-01-01 10:00:00+18:01",
    "2023-01-01 10:00:00+01:00\n",
    "2023-01-01 10:00:00.5",
    "1999-12-31 23:00:00Z",
)
BAD_NUMBERS = (
    None,
    "",
    " NA ",
    "NaN",
    "inf",
    "1e3",
    "1 204,5",
    "1,2.3",
    "٣",
    "5\t",
    "1" * 13,
)

# Covers both DST transitions, both reporting window boundaries, the chart range, and a data gap.
TIME_SPANS = (
    ("2021-12-31 20:00", 8),
    ("2022-10-20 00:00", 16 * 24),
    ("2022-12-31 18:00", 30),
    ("2023-01-30 20:00", 8),
    ("2023-03-25 20:00", 30),
    ("2023-04-05 08:00", 8),
)
INSTANTS = [
    at(start) + step * HOUR for start, hours in TIME_SPANS for step in range(hours)
]
INSTANTS += [instant + timedelta(minutes=15) for instant in INSTANTS[::25]]


def build_edge_case_inputs() -> Inputs:
    rng, inputs = random.Random(7), Inputs()
    for index, zone in enumerate(ZONES):
        _add_zone(inputs, rng, f"z{index}", zone)
        _add_extracts(inputs, rng, zone)
    for portfolio, zone in (
        (-3, "Z"),
        (0, "Z"),
        (2**62 + 1, "Z"),
        (0, ZONES[1]),
        (9, "no market"),
    ):
        _add_portfolio(inputs, rng, portfolio, zone)
    _add_catalog_edge_cases(inputs)
    _add_deliveries(inputs, rng)
    for rows in inputs.rows.values():
        rng.shuffle(rows)
    return inputs


def _random_time_text(rng: random.Random, instant) -> str | None:
    if rng.random() < 0.85:
        return instant.astimezone(PRAGUE).isoformat(" ")
    unusual_tz = timezone(timedelta(minutes=rng.choice([-18 * 60, -30, 18 * 60])))
    variants = [
        f"{instant:%Y-%m-%dT%H:%M:%S}Z",
        f"  {instant:%Y-%m-%d %H:%M:%S} ",
        instant.astimezone(unusual_tz).isoformat(),
        rng.choice(BAD_TIMES),
    ]
    return rng.choice(variants)


def _random_number_text(
    rng: random.Random, value: float, decimal_mark: str = ","
) -> str | None:
    text = f"{value:.3f}".replace(".", decimal_mark)
    if rng.random() < 0.9:
        return text
    near_zero = f"0{decimal_mark}00000000012"
    return rng.choice([f" {text}0 ", "-0", "+0", near_zero, rng.choice(BAD_NUMBERS)])


def _add_values(inputs, rng, domain, series_id, low, high, instants=INSTANTS) -> None:
    value = low
    for index, instant in enumerate(instants):
        if index % 50 > 6:
            value = rng.uniform(low, high) * (10 if rng.random() < 0.02 else 1)
        for _ in range(rng.choices([0, 1, 2], [1, 16, 2])[0]):
            text = _random_number_text(rng, value, domain.observations.decimal_mark)
            loaded_at = (
                instant + rng.choice([-900, -20, 30, 48, 49, 168, 169, 1200]) * HOUR
            )
            nullable_id = series_id if rng.random() < 0.995 else None
            inputs.observe(
                domain, nullable_id, _random_time_text(rng, instant), text, loaded_at
            )


def _add_zone(inputs: Inputs, rng: random.Random, prefix: str, zone: str) -> None:
    for revision in ("current", *REVISIONS):
        instants = INSTANTS if revision == "current" else INSTANTS[380:430]
        inputs.series(
            MARKET, f"{prefix}{revision}", SYSTEM_IMBALANCE, zone, type=revision
        )
        _add_values(inputs, rng, MARKET, f"{prefix}{revision}", -90, 100, instants)
        for price in ("imbalance", "counter_imbalance"):
            name = price if revision == "current" else f"{price}_{revision}"
            inputs.series(
                PRICES, f"{prefix}{name}", name, zone, timestamp="2023-04-01 10:00:00"
            )
            _add_values(inputs, rng, PRICES, f"{prefix}{name}", -500, 6800, instants)
    inputs.series(PRICES, f"{prefix}spot", "spot_auction", zone)
    _add_values(inputs, rng, PRICES, f"{prefix}spot", -5, 200)
    inputs.series(PRICES, f"{prefix}rate", "eur_czk", zone, commodity="FX", tenor="P1D")
    _add_values(inputs, rng, PRICES, f"{prefix}rate", 24, 25, INSTANTS[len(zone) :: 40])


def _add_portfolio(
    inputs: Inputs, rng: random.Random, portfolio: int, zone: str
) -> None:
    for name in SERIES_FILTERS["portfolio"]["name"][2 if portfolio == 0 else 0 :]:
        series_id = f"#{portfolio};{zone},{name}"
        inputs.series(VOLUMES, series_id, name, zone, portfolio_id=portfolio)
        _add_values(inputs, rng, VOLUMES, series_id, -0.2, 2)
    for revision in ("V0", "V2") if portfolio else REVISIONS:
        series_id = f"{portfolio}{zone}{revision}"
        inputs.series(
            VOLUMES, series_id, name, zone, portfolio_id=portfolio, type=revision
        )
        _add_values(inputs, rng, VOLUMES, series_id, 0, 2, INSTANTS[370:420])


def _add_catalog_edge_cases(inputs: Inputs) -> None:
    long_leg, short_leg = (
        f"#0;Z,{name}" for name in SERIES_FILTERS["portfolio"]["name"][-2:]
    )
    for series_id in (long_leg, short_leg, long_leg):
        inputs.series(VOLUMES, series_id, series_id[5:], portfolio_id=5, unit="kWh")
    inputs.series(
        VOLUMES, long_leg, "spotreba_c", portfolio_id=-3, unit=None, source_id="ž"
    )
    inputs.series(VOLUMES, long_leg, "spotreba_c", portfolio_id=6, source_id="z")
    inputs.series(VOLUMES, long_leg, "spotreba_c", None, portfolio_id=7)
    inputs.series(VOLUMES, short_leg, "spotreba_c", portfolio_id=8, type="aktualni")
    inputs.series(VOLUMES, short_leg, None, portfolio_id=8, type="V0", timestamp="soon")
    inputs.series(PRICES, "z0spot", "imbalance", commodity="NG", tenor="P1D")
    inputs.series(PRICES, "z1imbalance", "imbalance", currency="czk")
    inputs.series(PRICES, "z0current", "imbalance", "no market")
    for domain in DOMAINS:
        for series_id in ("", "unlisted", "z0current"):
            inputs.observe(domain, series_id, INSTANTS[9], 123456789012.5)
            inputs.observe(domain, series_id, INSTANTS[200], -1)


def _add_extracts(inputs: Inputs, rng: random.Random, zone: str) -> None:
    files = {
        "v0": ("2022-10-20", 330),
        "v1": ("2022-10-28", 100),
        "v2": ("2022-10-30", 130),
    }
    for suffix, (first_day, hours) in {**files, "v2_draft": ("2023-03-26", 30)}.items():
        line_no = rng.choice([-40, 4000])
        for step in range(hours):
            instant = at(first_day) + step * HOUR
            day = instant.astimezone(PRAGUE).date()
            day_variants = [
                f"{day:%d.%m.%Y}",
                f" {day.day}.{day.month}.{day.year}",
                "31.11.2022",
                None,
            ]
            hour = (instant - at(str(day))) // HOUR + 1
            for _ in range(rng.choices([0, 1, 2], [1, 60, 1])[0]):
                line_no += rng.choices([1, 2, 5000], [30, 2, 1])[0]
                measures = {
                    name: _random_number_text(rng, rng.randint(-3, 3))
                    for name in EXTRACTS.columns
                    if name.endswith("mwh")
                }
                inputs.add(
                    EXTRACTS,
                    balance_zone=zone,
                    file_name=f"odchylky_{suffix}.csv",
                    line_no=line_no,
                    den=rng.choices(day_variants, [20, 5, 1, 1])[0],
                    hodina=rng.choices([hour, 0, 26, None], [40, 1, 1, 1])[0],
                    **measures,
                )
    inputs.extract(1, [("no day", 1, "1")], zone=f"{zone} without days")


def _quote_csv_cell(cell) -> str:
    text = "" if cell is None else str(cell)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',;"') else text


def _add_deliveries(inputs: Inputs, rng: random.Random) -> None:
    def deliver_csv(layout, records: list[dict]) -> None:
        header = [
            *layout.header,
            *rng.sample(["note", "", "tenor", "delivery_start"], 1),
        ]
        rng.shuffle(header)
        rows = [
            header,
            *[[record.get(name, 'x";,') for name in header] for record in records],
        ]
        lines = [layout.separator.join(map(_quote_csv_cell, row)) for row in rows]
        for malformed_line in (
            "",
            " ",
            f'"{lines[-1]}',
            f'a"b{lines[-1]}',
            lines[-1] + layout.separator,
        ):
            lines.insert(rng.randrange(1, len(lines) + 1), malformed_line)
        content = rng.choice(["", "\ufeff", "\n"]) + rng.choice(["\n", "\r\n"]).join(
            lines
        )
        for _ in range(rng.choice([1, 1, 3])):
            received_at = f"2023-05-0{rng.randint(1, 3)}"
            inputs.deliver(
                layout.name, content, received_at, rng.choice(["odchylky_v1.csv", "x"])
            )

    for _ in range(8):
        for domain in DOMAINS:
            catalog, decimal_mark = (
                inputs.rows[domain.catalog.name],
                domain.observations.decimal_mark,
            )
            hours = [*INSTANTS[2:12], at("2022-06-15"), at("2023-06-15")]
            corrections = [
                {
                    "id": rng.choice([*catalog[:12], {"id": ""}])["id"],
                    domain.time_column: _random_time_text(rng, rng.choice(hours)),
                    "value": _random_number_text(
                        rng, rng.randint(-2, 2) / 2, decimal_mark
                    ),
                }
                for _ in range(60)
            ]
            deliver_csv(domain.observations, corrections)
            catalog_updates = [
                {
                    **rng.choice(catalog),
                    **rng.choice(
                        [{}, {"id": "new"}, {"id": ""}, {"portfolio_id": " 1"}]
                    ),
                    "timestamp": rng.choice(
                        ["2023-04-01 12:00:00+02:00", "", "2020-01-01"]
                    ),
                }
                for _ in range(4)
            ]
            deliver_csv(domain.catalog, catalog_updates)
        days = ["26.3.2023", "27.03.2023", "", "30.2.2023"]
        lines = [
            (rng.choice(days), hour, "-1,5") for hour in (1, " 02 ", 100, "", "x", 0)
        ]
        deliver_csv(EXTRACTS, [dict(zip(EXTRACTS.header, line)) for line in lines])

    header = "id,delivery_start,value"
    long_line = 'z0spot,2023-01-01 00:00:00,"' + 'ab""' * 20_000 + '"'
    empty_contents = [None, None, "", "\ufeff\r\n\n", header]
    bad_headers = [header.upper(), f"{header},id", f'"{header}', f"{header}\r"]
    for content in (
        *empty_contents,
        *bad_headers,
        f'"id"{header[2:]}\n{long_line}\na\rb,,1\r',
    ):
        inputs.deliver(PRICES.observations.name, content)
    inputs.deliver("Market_Prices_TS", header)
