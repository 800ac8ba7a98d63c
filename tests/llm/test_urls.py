"""URL filters: parts of URLs, listed rules, and rules mined from what these decide."""

import random
from itertools import combinations

from agrolens.llm.urls import judge_urls, mine_rules

SCHEMA = "page_id long, url string, host string, parts string"


def judged(spark, urls, **settings):
    rows = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], SCHEMA)
    return [tuple(r)[1:] for r in sorted(judge_urls(rows, **settings).collect())]


def test_listed_rules(spark):
    cases = {
        "http://A.Example.ORG/es/1?x=/en": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://x.com/de/9": ("x.com", "/de/9", "com/de/", "block"),
        "http://x.org": ("x.org", "", None, "allow"),
        "http://x.org?a://b.com/fr/": ("x.org", "", None, "allow"),
        "no scheme.org/es/": ("", "", None, "allow"),
        "a\nb://É.Net/x": ("É.net", "/x", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(spark, list(cases)) == list(cases.values())


def test_mined_rules_decide_the_rest(spark):
    urls = [f"http://s{i}.com/de/pills/{i}" for i in range(50)] + [f"http://n{i}.com/fr/news/{i}" for i in range(50)]
    got = judged(spark, urls + ["http://other.net/pills/3", "http://other.net/news/3", "http://other.net/3"] + 2 * ["http://again.net/pills/4"])
    assert [v for *_, v in got[100:]] == ["block", "allow", "allow", "block", "block"]
    assert [r for _, _, r, _ in got[100:]] == [None] * 5


def test_long_shared_paths_are_mined_quickly(spark):
    """Mined one by one, 25 shared parts would give 33 million combinations."""
    shared = "/".join(f"part{chr(97 + i)}" for i in range(25))
    urls = [f"http://s{i}.com/de/{shared}/{i}" for i in range(300)] + [f"http://n{i}.com/fr/news" for i in range(300)]
    got = judged(spark, urls + [f"http://other.net/{shared}/x", "http://other.net/partc", "http://other.net/news"])
    assert [v for *_, v in got[600:]] == ["block", "block", "allow"]


def test_mined_rules_equal_a_count_of_all_combinations(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(150):
        parts = sorted({rng.choice("abcdef") for _ in range(rng.randrange(1, 5))})
        rows.append((parts, "block" if "a" in parts and "b" in parts or rng.random() < 0.2 else "allow"))
    want = {}
    for size in (1, 2, 3):
        for combination in combinations("abcdef", size):
            verdicts = [v for parts, v in rows if set(combination) <= set(parts)]
            for verdict in set(verdicts):
                n = verdicts.count(verdict)
                if n >= 0.05 * len(rows) and n / len(verdicts) >= 0.8:
                    want[combination, verdict] = (round(n / len(verdicts), 9), round(n / len(rows), 9))
    mined = mine_rules(spark.createDataFrame(rows, "parts array<string>, verdict string"), 0.05, 0.8).collect()
    assert want and {(tuple(sorted(r.parts)), r.verdict): (round(r.confidence, 9), round(r.support, 9)) for r in mined} == want


def test_empty_table(spark):
    assert judged(spark, []) == []
