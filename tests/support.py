"""Shared builders of small test tables."""

import numpy as np

from tradecast import schema as S


def sparse_log(spark, seed, n=400):
    """A small labelled log with every sparse-layout column filled (made up for tests)."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        r = {c: None for c in S.LOG_COLUMNS}
        g = int(rng.integers(0, 3))
        r.update(instance_id=i, item_category_list="100;" + str(200 + int(rng.integers(0, 4))),
                 item_brand_id=int(rng.integers(0, 5)), item_city_id=int(rng.integers(0, 3)),
                 item_price_level=int(rng.integers(0, 10)), item_sales_level=int(rng.integers(0, 17)),
                 item_collected_level=int(rng.integers(0, 17)), item_pv_level=int(rng.integers(0, 21)),
                 user_gender_id=g, user_age_level=1000 + int(rng.integers(0, 4)),
                 user_occupation_id=2002 + int(rng.integers(0, 4)),
                 user_star_level=3000 + int(rng.integers(0, 5)),
                 context_timestamp=1785500000 + int(rng.integers(0, 600000)),
                 context_page_id=4001 + int(rng.integers(0, 5)),
                 shop_review_num_level=int(rng.integers(0, 25)),
                 shop_review_positive_rate=float(rng.uniform(0.9, 1.0)),
                 shop_star_level=5000 + int(rng.integers(0, 20)),
                 shop_score_service=float(rng.uniform(0.8, 1.0)),
                 shop_score_delivery=float(rng.uniform(0.8, 1.0)),
                 shop_score_description=float(rng.uniform(0.8, 1.0)),
                 is_trade=int(rng.uniform() < 0.2 + 0.1 * g))
        rows.append(tuple(r[c] for c in S.LOG_COLUMNS))
    return spark.createDataFrame(rows, S.LOG_SCHEMA)
