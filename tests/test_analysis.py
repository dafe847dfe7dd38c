import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest
from tallydock.plans.analysis import lifecycle, market, quality, stock
from tests.support.tables import read_rows, make_records, write_tables

JOBS = [
    market.weekly_top_titles,
    market.distributor_market_share,
    lifecycle.title_release_curves,
    lifecycle.fit_sales_decay,
    quality.store_week_gaps,
    quality.repeated_video_facts,
    stock.retail_stock_cover,
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Generate low-cardinality random tables that combine nulls, ties, duplicates, refunds and unknown IDs."""
    rng = random.Random(11)

    def generate_rows(id_column, count, **choices):
        return [
            {id_column: row_id}
            | {name: rng.choice(values) for name, values in choices.items()}
            for row_id in range(count)
        ]

    amounts = [None, 0, 1, 1, 2, -1, "0.0001"]
    days = [
        None,
        19990101,
        20211227,
        20220103,
        20220104,
        20220110,
        20220131,
        20220704,
        20230102,
    ]
    titles = [
        None,
        "",
        " ",
        "É",
        "é",
        "Z",
        "🎬",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        *"abcdefghijkl",
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd_analysis"),
        video_sources=generate_rows("source_id", 4, source_name=[None, "canal"]),
        video_products=generate_rows(
            "product_id",
            150,
            title=titles,
            distributor=[None, "HELIOR", "MAJOR01", "Indie"],
            release_week=[None, 2022, 20215253, 20225201, 20225202],
            channel=[None, "est", "EST", "EST", "VOD"],
            display_category=[None, "Film", "Film"],
        ),
        video_facts=generate_rows(
            "fact_id",
            8000,
            product_id=[None, *range(155)],
            source_id=[None, 1, 3, 9],
            day_id=days,
            country_id=[None, 1, 1, 2],
            sales_volume=amounts,
            sales_value=amounts,
        ),
        retail_outlets=generate_rows(
            "outlet_id",
            12,
            source_name=["A", "A_STOCK", "A_STOCK_STOCK", "_STOCK"],
            outlet_code=[None, "X", "X "],
        ),
        retail_products=generate_rows(
            "product_id",
            30,
            source_name=["A", "B"],
            ean=[None, None, None, "", " 00", "01", "1 ", "1", "M1"],
            material_code=[None, None, None, "", "0", " m1", "M1", "ß", "SS", "1"],
        ),
        retail_facts=generate_rows(
            "fact_id",
            400,
            day_id=days[:3],
            outlet_id=[None, *range(14)],
            product_id=[None, 0, 1, 2, 3, 99],
            sales_volume=amounts,
            stock_volume=amounts,
        ),
    )


def test_price_quantiles_are_within_rank_tolerance(spark, tables_dir):
    channels = {
        product["product_id"]: product["channel"]
        for product in read_rows(tables_dir, "video_products")
    }
    prices = defaultdict(list)
    for fact in read_rows(tables_dir, "video_facts"):
        channel = channels.get(fact["product_id"])
        volume = fact["sales_volume"] or 0
        value = fact["sales_value"] or 0
        if (
            fact["source_id"] is not None
            and channel in ("EST", "VOD")
            and volume > 0
            and value > 0
        ):
            prices[fact["source_id"], channel].append(float(value) / float(volume))
    rows = quality.approx_unit_price_quantiles(spark, tables_dir).collect()
    assert len(rows) == len(prices)
    for row in rows:
        sorted_prices = sorted(prices[row.source_id, row.channel])
        tolerance = 0.01 * len(sorted_prices) + 1
        assert row.fact_count == len(sorted_prices)
        for quantile, price in (
            (0.05, row.price_p05),
            (0.5, row.price_p50),
            (0.95, row.price_p95),
        ):
            min_rank = bisect_left(sorted_prices, price) + 1
            max_rank = bisect_right(sorted_prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_prices)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize(
    "history",
    [[], [(3, 2, 20220103, 5), (4, 2, 20220606, 5)]],
    ids=["untrained", "one example"],
)
def test_forecast_ignores_sales_after_week_eight(spark, tmp_path, history):
    def predict_volume(late_volume):
        facts = make_records(
            "fact_id product_id day_id sales_volume",
            (1, 1, 20230102, 10),
            (2, 1, 20230306, late_volume),
            *history
        )
        products = make_records("product_id release_week", (1, 20235201), (2, 20225201))
        tables_dir = write_tables(
            tmp_path / str(late_volume), video_facts=facts, video_products=products
        )
        return (
            lifecycle.forecast_first_year_volume(spark, tables_dir)
            .first()
            .predicted_volume
        )

    assert 9.99 < predict_volume(1) == predict_volume(5000)


def find_connected_components(keys_by_id: dict[int, list]) -> dict[int, int]:
    """Map each ID to the lowest ID in its connected component, using a depth-first search over shared keys."""
    ids_by_key = defaultdict(list)
    for row_id, keys in keys_by_id.items():
        for key in enumerate(keys):
            if key[1]:
                ids_by_key[key].append(row_id)
    root_by_id = {}
    for root in sorted(keys_by_id):
        stack = [root]
        while stack:
            row_id = stack.pop()
            if row_id not in root_by_id:
                root_by_id[row_id] = root
                stack += [
                    neighbor
                    for key in enumerate(keys_by_id[row_id])
                    for neighbor in ids_by_key.pop(key, [])
                ]
    return root_by_id


def normalize_code(text):
    text = (text or "").strip()
    return text if text.strip("0") else None


def expected_title_groups(products):
    keys = {
        p["product_id"]: [
            (p["title"] or "").strip().lower(),
            normalize_code(p["external_code"]),
        ]
        for p in products
    }
    root_by_id = find_connected_components(keys)
    titles = defaultdict(list)
    for product in products:
        titles[root_by_id[product["product_id"]]].append(product["title"])
    return [
        (member, root, len(titles[root]), len(set(titles[root]) - {None}))
        for member, root in root_by_id.items()
    ]
