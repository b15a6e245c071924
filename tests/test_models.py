"""The learned queries: they must beat the mean on data with structure, and respect what was seen."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from boxoffice.operators import mark_model as MM
from boxoffice.operators import recommend as RC
from boxoffice.plans import queries as Q


def _taste_reviews(spark, customers=120, films=40, seed=3):
    # Made-up marks: two customer groups with opposite tastes over two film groups.
    rng = random.Random(seed)
    rows = []
    for c in range(customers):
        for f in rng.sample(range(films), 18):
            likes = (c % 2) == (f % 2)
            rows.append((c, f, (9 if likes else 2) + rng.choice((-1, 0, 1)), "text"))
    return spark.createDataFrame(rows, "id_customer bigint, id_film bigint, mark int, review string")


def test_als_beats_the_mean_when_marks_have_structure(spark):
    model, mean = RC.heldout_rmse(_taste_reviews(spark), tempfile.mkdtemp(prefix="boxoffice-als-"), ranks=(2, 4), regs=(0.05, 0.5), max_iter=8)
    assert model < 0.6 * mean


def test_recommendations_reach_every_customer_and_skip_seen_films(spark):
    # Made-up chain; customer ids lie beyond 32 bits, 999 never wrote a review, 1000 saw all films but one.
    far = 1 << 40
    reviews = _taste_reviews(spark, customers=30, films=20).withColumn("id_customer", F.col("id_customer") + far)
    films = spark.range(20).select(F.col("id").alias("id_film"))
    screenings = spark.createDataFrame([(100 + f, f) for f in range(20)], "id_session bigint, id_film bigint")
    sold = [(far, 101), (far + 1, 103), *((1000, 100 + f) for f in range(19))]
    tickets = spark.createDataFrame([(n, *t) for n, t in enumerate(sold)], "id_ticket bigint, id_customer bigint, id_session bigint")
    ids = [*range(far, far + 30), 999, 1000]
    viewers = spark.createDataFrame([(c,) for c in ids] + [(far,), (None,)], "id_customer bigint")
    db = {"reviews": reviews, "films": films, "screenings": screenings, "tickets": tickets, "viewers": viewers}
    folder = tempfile.mkdtemp(prefix="boxoffice-als-")
    got = RC.film_recommendations(db, folder, k=3, groups=4, choice=3, ranks=(2,), regs=(0.1,), max_iter=5).collect()
    seen = {}
    for r in RC.seen_films(db).collect():
        seen.setdefault(r.id_customer, set()).add(r.id_film)
    per_customer = {c: [] for c in ids}
    for r in got:
        assert r.id_film not in seen.get(r.id_customer, ())
        per_customer[r.id_customer].append(r)
    for c, rows in per_customer.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(3, 20 - len(seen.get(c, ()))) + 1))
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    assert [r.id_film for r in per_customer[1000]] == [19]


def test_recommendations_follow_taste(spark):
    reviews = _taste_reviews(spark)
    films = spark.range(40).select(F.col("id").alias("id_film"))
    none = spark.createDataFrame([], "id_ticket bigint, id_customer bigint, id_session bigint, id_film bigint")
    db = {"reviews": reviews, "films": films, "screenings": none, "tickets": none, "viewers": reviews}
    folder = tempfile.mkdtemp(prefix="boxoffice-als-")
    got = RC.film_recommendations(db, folder, k=3, groups=4, ranks=(2,), regs=(0.1,), max_iter=8).collect()
    assert sum(r.id_customer % 2 == r.id_film % 2 for r in got) >= 0.95 * len(got) > 0


def test_best_new_films_are_the_same_within_a_row_and_joined(spark, monkeypatch):
    # Made-up tastes: customer c has seen the first 3 * c of 40 films, and customer 99 none;
    # every third customer has no taste of their own.
    rng = random.Random(11)
    taste = lambda: [rng.uniform(-1, 1) for _ in range(2)]
    films = spark.createDataFrame([(f, taste()) for f in range(40)], "id_film bigint, film_taste array<float>")
    people = [(c, taste() if c % 3 else None, c % 2) for c in [*range(14), 99]]
    seen = {c: set(range(3 * c)) if c < 14 else set() for c, _, _ in people}
    customers = spark.createDataFrame(people, "id_customer bigint, taste array<float>, taste_group int")
    pairs = spark.createDataFrame([(c, f) for c, fs in seen.items() for f in fs], "id_customer bigint, id_film bigint")
    folder = tempfile.mkdtemp(prefix="boxoffice-als-")
    groups = [(0.5, 0.1), (-0.3, 0.8)]
    places = RC.ranked_films(films, groups, f"{folder}/ranked")
    ranking = {(r.taste_group, r.place): (r.id_film, r.film_taste) for r in places.collect()}
    tastes = {r.id_customer: r.taste or groups[r.taste_group] for r in customers.collect()}
    expected = []
    for c, _, group in people:
        asked = [ranking[group, p] for p in range(1, min(40, len(seen[c]) + 6) + 1)]
        marks = sorted((-(tastes[c][0] * t[0] + tastes[c][1] * t[1] + 5.0), f) for f, t in asked if f not in seen[c])
        expected += [(c, f, -m, n) for n, (m, f) in enumerate(marks[:3], 1)]
    for held in (0, 20, 200):  # all customers joined, some, none
        monkeypatch.setattr(RC, "TOP_PLACES", held)
        got = RC.best_new_films(customers, places, pairs, f"{folder}/{held}", k=3, choice=6, rank=2, mean=5.0)
        assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_text_model_learns_words_that_carry_the_mark(spark):
    # Made-up review texts whose words decide the mark.
    rng = random.Random(5)
    good, bad, filler = ["great", "moving", "superb"], ["dull", "awful", "boring"], ["film", "plot", "actors", "the"]
    rows = []
    for i in range(600):
        positive = rng.random() < 0.5
        words = rng.sample(good if positive else bad, 2) + rng.sample(filler, 2)
        rng.shuffle(words)
        rows.append((i, i % 17, 9 if positive else 2, " ".join(words)))
    rows.append((9999, 1, 42, "great great"))  # out of range: scored, never trained on
    rows.append((9998, 1, 5, None))  # no text: not scored
    reviews = spark.createDataFrame(rows, "id_customer bigint, id_film bigint, mark int, review string")
    scored = MM.review_mark_prediction(reviews, features=1 << 10)
    err = MM.heldout_error(scored).first()
    assert err.model_mae < 0.5 * err.mean_mae
    assert scored.count() == 601
    assert scored.filter("predicted_mark < 0 OR predicted_mark > 10").count() == 0


def test_registered_models_run_over_the_tables(spark, sf0001):
    recs = Q.film_recommendations(spark, sf0001)
    assert recs.columns == ["id_customer", "id_film", "score", "rank"]
    assert recs.filter("rank > 5").count() == 0
    marks = Q.review_mark_prediction(spark, sf0001)
    assert {"predicted_mark", "split"} <= set(marks.columns)
