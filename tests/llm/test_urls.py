"""Test URL rules on hand-written cases and boosted trees on held-out URLs. All URLs are fake."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from gridlake.llm.boosted_trees import fit_boosted_trees
from gridlake.llm.urls import Rule, classify_urls, train_url_model
from tests.comparison import assert_rows_equal
from tests.llm.texts import random_words

RULES = [
    Rule("allow", "test"),
    Rule("block", "shop.test", "/cart/"),
    Rule("allow", "www.shop.test", "/cart/"),
    Rule("allow", "tie.example"),
    Rule("block", "tie.example"),
]


def labelled_url(seed):
    rng, (site, topic, page) = random.Random(seed), random_words(3, seed)
    allowed_urls = [
        f"https://{site}.example/{topic}/{page}.html",
        f"https://www.{site}.test/{topic}?page={rng.randrange(9)}",
        f"http://news.{site}-{topic}.example/{rng.randrange(1990, 2030)}/{page}/",
    ]
    blocked_urls = [
        f"http://{rng.getrandbits(80):x}.example/{page}",
        f"https://{site}.invalid/{topic}/{page}.html",
        f"https://{site}.example/{topic}/{page}.exe",
        f"http://news.{site}-casino.example/{rng.randrange(1990, 2030)}/{page}/",
        f"https://www.{site}.test/{topic}?"
        + "&".join(f"{name}=1" for name in random_words(7, seed)),
        f"https://{site}.example" + f"/{topic}" * 12,
    ]
    return rng.choice(blocked_urls if seed % 3 == 0 else allowed_urls), seed % 3 == 0


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(labelled_url, range(1500)), (None, True), ("x", None), ("", False)]
    return train_url_model(spark.createDataFrame(rows, "url string, blocked boolean"))


def make_pages_df(spark, urls):
    pages_df = spark.createDataFrame(
        [(None, url) for url in urls], "page_id long, url string"
    )
    return pages_df.withColumns(
        {name: lit(0) for name in ("host", "path", "rule", "score")}
    ).coalesce(2)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(3).normal(size=(3000, 4))
    labels = (features[:, 0] ** 2 + features[:, 2] ** 2 < 1.4).astype(int)
    probabilities = fit_boosted_trees(features[:2000], labels[:2000]).predict(
        features[2000:]
    )
    assert ((probabilities > 0.5) == labels[2000:]).mean() > 0.95


def test_held_out_accuracy(model):
    urls, labels = zip(*map(labelled_url, range(2000, 3000)), strict=True)
    assert ((model(pa.array(urls)).to_numpy() > 0.5) == labels).mean() >= 0.98


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    cases = {
        "https://SHOP.test/cart/1?a=/b": (
            "shop.test",
            "/cart/1",
            "shop.test/cart/",
            "block",
        ),
        "ftp://a.www.shop.test/cart/#x": (
            "a.www.shop.test",
            "/cart/",
            "www.shop.test/cart/",
            "allow",
        ),
        "https://myshop.test/cart/a.exe": (
            "myshop.test",
            "/cart/a.exe",
            "test/",
            "allow",
        ),
        "https://shop.test/CART/": ("shop.test", "/CART/", "test/", "allow"),
        "x://tie.example/?to=y://z.test/": (
            "tie.example",
            "/",
            "tie.example/",
            "block",
        ),
        "https://kalo.example/mi/nu.html": (
            "kalo.example",
            "/mi/nu.html",
            None,
            "allow",
        ),
        "https://kalo.example/mi/nu.exe": ("kalo.example", "/mi/nu.exe", None, "block"),
    }
    assert_rows_equal(
        classify_urls(make_pages_df(spark, cases), model, RULES).drop(
            "page_id", "score"
        ),
        cases.values(),
    )


def test_edge_case_urls_and_empty_tables(spark):
    untrained_model = train_url_model(
        spark.createDataFrame([], "url string, blocked boolean")
    )
    long_path = "/a" * 400_000
    urls = [
        None,
        "",
        "shop.test/cart/",
        "http://shop.test?q",
        f"http://É\n{long_path}",
        None,
    ]
    host_path_pairs = [("", "")] * 4 + [("shop.test", ""), ("É\n", long_path)]
    expected = [(None, *pair, None, "allow", 0.5) for pair in host_path_pairs]
    assert_rows_equal(
        classify_urls(make_pages_df(spark, urls), untrained_model, RULES), expected
    )
    assert classify_urls(make_pages_df(spark, []), untrained_model).isEmpty()
