"""Category names suggested to businesses, against a plain version that scores every name for every business."""

import collections
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from revlens.operators.numbering import number_rows
from revlens.plans import suggestions
from revlens.sources.tables import Tables


def tables(spark, name):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], name))
    return t.reviews, t.businesses


def steps(odds):
    return math.floor(math.log(odds) * suggestions.STEPS)


def plain_ranks(reviews, businesses):
    """{(business, name): (advertised, rank, reviews)} of all names, in Python."""
    claims, known = collections.defaultdict(set), set()
    for b in businesses.select("business_id", "categories").collect():
        known.add(b.business_id)
        claims[b.business_id] |= {c.strip() for c in (b.categories or "").split(",") if c.strip()}
    texts = {r.review_id: (r.business_id, r.text) for r in reviews.collect() if r.text is not None}
    count, mentions = collections.Counter(), collections.defaultdict(collections.Counter)
    for business, text in texts.values():
        if business in known:
            count[business] += 1
            mentions[business].update(set(re.findall(r"\w+", text.upper().lower())))
    usual = {b: {w for w, n in mentions[b].items() if n >= count[b] * suggestions.USUAL_SHARE} for b in count}
    names = sorted(set().union(*claims.values()))
    users = collections.Counter(w for words in usual.values() for w in words)
    both = collections.Counter((w, c) for b, words in usual.items() for c in claims[b] for w in words)
    everyone = collections.Counter(c for own in claims.values() for c in own)
    claimants = collections.Counter(c for b in usual for c in claims[b])
    speaking = collections.defaultdict(list)
    for (w, c), n in both.items():
        if n >= suggestions.LEAST_SHARED:
            speaking[c].append(w)
    found = {}
    for b, words in usual.items():
        scores = {}
        for c in names:
            own = int(c in claims[b])
            scores[c] = steps(everyone[c] - own + 1)
            for w in speaking[c]:
                share = (users[w] - 1) / max(len(usual) - 1, 1)
                n, chance = both[w, c] - own, (claimants[c] - own) * share
                if (w in words and n >= suggestions.LEAST_SHARED
                        and n - chance >= suggestions.LEAST_SIGMAS * math.sqrt(chance * (1 - share))):
                    scores[c] += max(steps((n + suggestions.PRIOR) / (chance + suggestions.PRIOR)), 0)
        for rank, c in enumerate(sorted(names, key=lambda c: (-scores[c], c)), 1):
            found[b, c] = (c in claims[b], rank, count[b])
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ranks_equal_scoring_every_name(spark, name, monkeypatch):
    monkeypatch.setattr(suggestions, "LEAST_SIGMAS", 2.0)  # so that few businesses give evidence, too
    reviews, businesses = tables(spark, name)
    expected = plain_ranks(reviews, businesses)
    rows = suggestions.suggest_names(reviews, businesses).collect()
    found = {(r.business_id, r.category): (r.advertised, r["rank"], r.reviews) for r in rows}
    others = collections.defaultdict(list)
    for (b, c), (advertised, rank, _) in expected.items():
        if not advertised:
            others[b].append((rank, c))
    wanted = {key for key, row in expected.items() if row[0]}
    wanted |= {(b, c) for b, ranked in others.items() for _, c in sorted(ranked)[:5]}
    assert len(found) == len(rows) > 0 and found == {key: expected[key] for key in wanted}
    by_business = collections.defaultdict(list)
    for r in rows:
        by_business[r.business_id].append((r["rank"], r.fit))
    for ranked in by_business.values():
        fits = [fit for _, fit in sorted(ranked)]
        assert all(0 <= fit <= 1 for fit in fits) and fits == sorted(fits, reverse=True)


def test_case_copies_and_own_claims_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "LEAST_SIGMAS", 2.0)
    reviews, businesses = tables(spark, "sf0.01")
    before = {(r.business_id, r.category): r for r in suggestions.suggest_names(reviews, businesses).collect()}
    shouted = reviews.withColumn("text", F.upper("text"))
    after = suggestions.suggest_names(shouted.unionAll(shouted.limit(50)), businesses).collect()
    assert {(r.business_id, r.category): r for r in after} == before
    busy = max(before.values(), key=lambda r: r.reviews).business_id
    silent = businesses.withColumn("categories", F.when(F.col("business_id") != busy, F.col("categories")))
    after = {r.category: r.fit for r in suggestions.suggest_names(reviews, silent).collect() if r.business_id == busy}
    same = [c for c in after if (busy, c) in before]
    assert same and all(after[c] == before[busy, c].fit for c in same)


def test_reviews_tell_more_than_popularity(spark):
    reviews, businesses = tables(spark, "sf0.1")
    rows = suggestions.suggest_names(reviews, businesses).filter("advertised").collect()
    popular = collections.Counter(r.category for r in suggestions.business_claims(businesses).collect())
    place = {c: i for i, (c, _) in enumerate(sorted(popular.items(), key=lambda item: (-item[1], item[0])), 1)}
    assert sum(r["rank"] for r in rows) <= 0.8 * sum(place[r.category] for r in rows)


def test_no_reviews_or_no_names(spark):
    reviews, businesses = tables(spark, "sf0.001")
    assert suggestions.suggest_names(reviews.limit(0), businesses).count() == 0
    nameless = businesses.withColumn("categories", F.lit(None).cast("string"))
    assert suggestions.suggest_names(reviews, nameless).count() == 0


def test_numbers_run_through_all_ranges(spark):
    rows = number_rows(spark.range(1000, numPartitions=7).withColumn("key", F.col("id") % 3), ["key", "id"], "n")
    expected = {i: n for n, i in enumerate(sorted(range(1000), key=lambda i: (i % 3, i)), 1)}
    assert {r.id: r.n for r in rows.collect()} == expected
