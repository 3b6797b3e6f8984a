"""Synthetic shop data with every expected data quality issue, including malformed CSV lines."""

import random

from tests.shop import (
    make_basket,
    make_campaign,
    csv_line,
    day,
    export_lines,
    make_timestamp,
    make_order,
    make_campaign_request,
    session,
    make_visit,
)

MISSPELLED_CHANNELS = ["Email", "paid_search ", ""]
CHANNELS = (
    ["email"] * 4
    + ["paid_search"] * 3
    + ["paid_social", "direct", *MISSPELLED_CHANNELS]
)
DAY_OFFSETS = [-62, -31, -4, -3, -1, 0, 1, 3, 4, 11, 38]
DISCOUNTS = [0.0, 0.0, 0.0, 0.05, 0.1, 0.25, 0.12, 0.5]
CAMPAIGN_NAMES = [
    None,
    "",
    "  padded  ",
    'a "quoted", name',
    "two\nlines",
    "back\\slash\\",
    "é🎈" * 30,
]

INVALID_SESSION_FIELDS = [
    {"session_ts": "2024-02-30 10:00:00"},
    {"session_ts": "2024-02-29 24:00:00"},
    {"session_ts": "2024-2-9 10:00:00"},
    {"session_ts": "2024-02-29T10:00:00"},
    {"session_ts": "2024-02-29"},
    {"session_ts": '""'},
    {"discount_pct": "1e-1"},
    {"discount_pct": " 0.1"},
    {"discount_pct": "NaN"},
    {"discount_pct": "9" * 400},
    {"discount_pct": '"0.1\n"'},
    {"converted": "yes"},
    {"converted": "1", "channel": ""},
    {"session_duration_s": "9223372036854775808"},
    {"session_duration_s": "+5"},
    {"pages_viewed": "3.0"},
    {"pages_viewed": "٣"},
    {"session_id": "", "channel": '""'},
    {"country": "KE,"},
]

EDGE_CASE_SESSION_FIELDS = [
    {"converted": "tRuE", "country": "NA"},
    {"discount_pct": '"0.10"', "device": '""'},
    {"discount_pct": "-0", "session_duration_s": "-9223372036854775808"},
    {"channel": '" e,""mail"" "', "device": '""""'},
    {"device": "tab\\", "country": ""},
]


def make_edge_case_tables(seed=7):
    choice = random.Random(seed).choice
    campaigns = _make_campaigns(choice)
    sessions = _make_sessions(choice)
    return {
        "campaigns": campaigns,
        "web_sessions": sessions + sessions[:12] + sessions[5:6] * 150,
        "web_orders": _make_orders(choice, sessions),
        "visit_feed": _make_visits(choice),
        "campaign_feed": [
            make_campaign_request(
                90 - n,
                choice([40, 41, 42, 45]),
                channel=choice(CHANNELS[:8]),
                slogan=slogan,
            )
            for n, slogan in enumerate(CAMPAIGN_NAMES)
        ],
        "export_lines": _make_export(choice, campaigns, sessions),
        "session_visitors": [
            {
                "session_id": row["session_id"],
                "visitor_id": choice([None, *[1] * 8, *range(2, 20)]),
            }
            for row in [*sessions[20:], session(5)]
        ],
    }


def _make_campaigns(choice):
    rows = [make_campaign(1, -90, 400, channel="paid_search", budget_usd=5000.01)]
    for number in range(9985, 10015):
        start_day = choice([-40, -4, -4, 0, 3, 36, 39])
        fields = {
            "channel": choice(CHANNELS[:7] + ["direct", "Email"]),
            "campaign_name": choice(CAMPAIGN_NAMES),
            "discount_pct": choice(DISCOUNTS),
            "budget_usd": choice([None, 0.0, 0.05, 3.0, 100.0, 100.0, 333.33]),
            "cpc_usd": choice([None, 0.0, 0.35, 1.0, 1.1]),
        }
        rows.append(
            make_campaign(
                number, start_day, start_day + choice([-2, 0, 3, 4, 7]), **fields
            )
        )
    return rows


def _pick_campaign_id(choice):
    return choice(
        [None, None, "CMP0001", "CMP0001", "CMP7", f"CMP{choice(range(9985, 10015))}"]
    )


def _make_sessions(choice):
    rows = []
    for number in range(9_999_850, 10_000_200):
        day_offset = choice(DAY_OFFSETS)
        fields = {
            "session_ts": make_timestamp(
                day_offset, *choice([(0, 0), (2, 30), (23, 59)])
            ),
            "channel": choice(CHANNELS),
            "campaign_id": _pick_campaign_id(choice),
            "discount_pct": choice(DISCOUNTS),
            "converted": day_offset != 3 and choice([True, False, False]),
            "session_duration_s": choice([None, -1, 0, 15, 40, 41, 200, 2**40]),
            "pages_viewed": choice([None, 0, 1, 2, 7, 4000]),
            "device": choice([None, "", "Mobile", "mobile", "mobile", "desktop"]),
            "country": choice([None, "NA", "ke", "KE", "KE", "US"]),
            "loaded_on": day(day_offset + choice([0, 0, 1, 21, -1])),
        }
        if choice(range(8)):
            rows.append(session(number, **fields))
    return rows + [
        session(12),
        session(0, session_id="S12x"),
        session(0, session_id="s99999999"),
    ]


def _make_orders(choice, sessions):
    rows = []
    conversions = [row for row in sessions if row["converted"] and choice(range(6))]
    for number, session_row in enumerate(
        conversions + sessions[:9] + conversions[:1] * 40, start=9_999_950
    ):
        session_fields = {
            name: session_row[name] for name in ("session_id", "channel", "campaign_id")
        }
        fields = session_fields | {
            "discount_pct": session_row["discount_pct"],
            "order_date": session_row["session_ts"].date(),
            "loaded_on": day(
                (session_row["loaded_on"] - day(0)).days + choice([0, 0, 2, -2, 3, -3])
            ),
            "gross_margin_usd": choice([None, -3.0, 13.46, 13.47, 15.0, 18.38, 18.39]),
        }
        anomalies = [
            {"session_id": "S10000203"},
            {
                "campaign_id": _pick_campaign_id(choice),
                "channel": choice([*CHANNELS, "affiliate"]),
            },
            {
                "product": choice(["Relay", "clinic"]),
                "category": choice([None, "services"]),
            },
            {
                "quantity": choice([0, 3, 40]),
                "revenue_usd": choice([0.0, 73.5, 980.01]),
            },
            {"final_price_usd": choice([0.0, 23.27, 23.28]), "discount_pct": 0.05},
            {"order_date": day(choice([-66, 70]))},
        ]
        rows.append(make_order(number, **fields | choice(anomalies + [{}] * 4)))
    return rows + rows[:7]


def _make_visits(choice):
    baskets = [
        make_basket(),
        make_basket("course", 3, 0.2575),
        make_basket("clinic", 2, None),
        make_basket("Relay"),
        make_basket(None),
        make_basket(quantity=0),
        make_basket(quantity=None),
        None,
    ]
    rows = [make_visit(5, 44, converted=None), make_visit(2**62, 46, converted=False)]
    for number in range(5_000_000_400, 5_000_000_000, -3):
        run_day = choice([41, 42, 43])
        fields = {
            "session_ts": make_timestamp(
                run_day - choice([0, 1, 1, 2, 3, 4, 21, -2]), *choice([(0, 0), (2, 30)])
            ),
            "channel": choice(CHANNELS),
            "converted": run_day != 42 and choice([True, True, False]),
            "basket": choice(baskets),
        }
        null_fields = choice(
            [{"session_ts": None}, {"channel": None}, {"converted": None}] + [{}] * 20
        )
        rows.append(make_visit(number, run=run_day, **fields | null_fields))
    return rows + rows[:30] + rows[9:10] * 60


def _make_export(choice, campaigns, sessions):
    updates = [{}, {"country": None}, {"session_ts": make_timestamp(5)}]
    updated_sessions = [row | choice(updates) for row in sessions[:30]]
    new_sessions = [
        session(
            20_000_000 + n % 9, choice(DAY_OFFSETS[:4]), channel=choice(CHANNELS[:9])
        )
        for n in range(15)
    ]
    invalid_lines = [
        csv_line(session(30_000_000), **fields) for fields in INVALID_SESSION_FIELDS
    ]
    edge_case_lines = [
        csv_line(session(40_000_000 + n), **fields)
        for n, fields in enumerate(EDGE_CASE_SESSION_FIELDS)
    ]
    order_lines = [
        csv_line(
            make_order(9_999_950 + n % 4, choice(DAY_OFFSETS), revenue_usd=n + 0.5)
        )
        for n in range(6)
    ]
    return export_lines(
        {
            "campaigns-1.csv": map(csv_line, campaigns),
            "campaigns-2.csv": [csv_line(campaigns[3], channel="direct"), "", "a,b"],
            "sessions-1.csv": [
                *map(csv_line, new_sessions),
                *edge_case_lines,
                *edge_case_lines,
            ],
            "sessions-2.csv": [
                *map(csv_line, updated_sessions),
                *invalid_lines,
                invalid_lines[0],
            ],
            "sessions-3.csv": [],
            "orders-1.csv": order_lines + order_lines[:2],
            "orders-2.csv": [
                csv_line(make_order(1), quantity="two"),
                csv_line(make_order(2), product=""),
            ],
        }
    )
