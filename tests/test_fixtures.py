"""Golden results on small dirty inputs written by the tests themselves."""

import datetime

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.merge import insert_if_absent, upsert, upsert_keep_surrogate
from reelhouse.plans import staging
from reelhouse.sources.exports import read_export

# A made-up metadata export: text in the collection column, a complete row, a
# repeated id, no genres and a zero budget, no release date, a non-numeric id,
# doubled quotes, and a quoted line break.
METADATA_CSV = '''adult,belongs_to_collection,budget,genres,homepage,id,imdb_id,original_language,original_title,overview,popularity,poster_path,production_companies,production_countries,release_date,revenue,runtime,spoken_languages,status,tagline,title,video,vote_average,vote_count
False,"{'id': 7, 'name': 'Saga'}",100,"[{'id': 16, 'name': 'Animation'}, {'id': 35, 'name': 'Comedy'}]",h,1,tt1,en,Alpha,plain,1.5,/a,[],[],2021-01-01,300,81.0,[],Released,t,Alpha,False,7.5,10
False,77,200,"[{'id': 18, 'name': 'Drama'}]",h,2,tt2,fr,Beta,plain,2.5,/b,[],[],2018-12-31,400,90.0,[],Released,t,Beta,False,6.5,20
False,,200,"[{'id': 18, 'name': 'Drama'}]",,2,tt2,fr,Beta,plain,2.5,/b,[],[],2018-12-31,400,90.0,[],Released,,Beta,False,6.5,21
True,,0,[],,3,tt3,de,Gamma,plain,0.5,/c,[],[],1874-12-09,0,1.0,[],Released,,Gamma,False,5.0,1
False,,50,"[{'id': 35, 'name': 'Comedy'}]",,4,tt4,en,Delta,plain,1.0,/d,[],[],,60,70.0,[],Planned,,Delta,False,4.0,2
False,,10,"[{'id': 999, 'name': 'Stray'}]",,1997-08-20,tt0,en,Broken,plain,1.0,/e,[],[],1999-09-09,10,60.0,[],Released,,Broken,False,3.0,3
False,,70,"[{'id': 18, 'name': 'Drama'}]",,5,tt5,es,Epsilon,"a ""big"", bad day",3.5,/f,[],[],2000-02-29,80,99.0,[],Released,,Epsilon,False,8.0,4
False,,90,"[{'id': 16, 'name': 'Animation'}]",,6,tt6,en,Zeta,"line one
line two",4.5,/g,[],[],2005-07-04,95,88.0,[],Released,,Zeta,False,9.0,5
'''

# A made-up price-index export with a missing value and a bad date.
PRICE_CSV = """DATE,CUSR0000SS62031
1999-01-01,100.5
1999-02-01,.
not-a-date,102.0
1999-03-01,101.25
"""


@pytest.fixture(scope="module")
def metadata(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("md") / "movies_metadata.csv"
    path.write_text(METADATA_CSV)
    return read_export(spark, str(path), "movies_metadata").cache()


def test_metadata_records_survive_quotes_and_line_breaks(metadata):
    assert metadata.count() == 8
    overview = {r["id"]: r["overview"] for r in metadata.collect()}
    assert overview["5"] == 'a "big", bad day'
    assert overview["6"] == "line one\nline two"


def test_movie_dimension(metadata):
    movies = {r["movie_id"]: r for r in staging.movie_dimension(metadata).collect()}
    assert sorted(movies) == [1, 2, 3, 5, 6]
    assert movies[2]["vote_count"] == 21
    assert movies[3]["budget"] == 0


def test_genre_and_bridge(metadata):
    genres = sorted(tuple(r) for r in staging.genre_dimension(metadata).collect())
    assert genres == [(16, "Animation"), (18, "Drama"), (35, "Comedy"), (999, "Stray")]
    bridge = sorted(tuple(r) for r in staging.movie_genre_bridge(metadata).collect())
    assert bridge == [(1, 16), (1, 35), (2, 18), (4, 35), (5, 18), (6, 16)]


def test_date_dimension(metadata):
    rows = sorted(tuple(r) for r in staging.date_dimension(metadata).collect())
    d = datetime.date
    assert rows == [
        (d(1874, 12, 9), 9, 50, 12, 4, 1874),
        (d(1999, 9, 9), 9, 36, 9, 3, 1999),
        (d(2000, 2, 29), 29, 9, 2, 1, 2000),
        (d(2005, 7, 4), 4, 27, 7, 3, 2005),
        (d(2018, 12, 31), 31, 1, 12, 4, 2018),
        (d(2021, 1, 1), 1, 53, 1, 1, 2021),
    ]


def test_price_index(spark, tmp_path):
    path = tmp_path / "price_index.csv"
    path.write_text(PRICE_CSV)
    rows = sorted(tuple(r) for r in staging.price_index_series(read_export(spark, str(path), "price_index")).collect())
    assert rows == [(datetime.date(1999, 1, 1), 100.5), (datetime.date(1999, 2, 1), None), (datetime.date(1999, 3, 1), 101.25)]


def test_ratings_merge_keeps_ids(spark):
    target = spark.createDataFrame([(1, 1, 10, 3.0), (2, 1, 11, 4.0), (3, 2, 10, 5.0)],
                                   "user_movie_id long, user_id int, movie_id int, rating double")
    batch = spark.createDataFrame([(1, 10, 3.5, 100), (1, 11, None, 101), (3, 12, 2.0, 102), (3, 12, 2.5, 103)],
                                  "userId int, movieId int, rating double, timestamp long")
    stage = staging.ratings_fact(batch)
    merged = sorted(tuple(r) for r in upsert_keep_surrogate(target, stage, ["user_id", "movie_id"], "user_movie_id", ["rating"]).collect())
    assert merged == [(1, 1, 10, 3.5), (2, 1, 11, None), (3, 2, 10, 5.0), (4, 3, 12, 2.5)]


def test_upsert_and_insert_only(spark):
    target = spark.createDataFrame([(16, "Cartoon"), (18, "Drama")], "genre_id int, genre_name string")
    stage = spark.createDataFrame([(16, "Animation"), (35, "Comedy")], "genre_id int, genre_name string")
    assert sorted(tuple(r) for r in upsert(target, stage, ["genre_id"]).collect()) == [
        (16, "Animation"), (18, "Drama"), (35, "Comedy")]
    t2 = spark.createDataFrame([(1, 16), (1, 18)], "movie_id int, genre_id int")
    s2 = spark.createDataFrame([(1, 16), (1, 35)], "movie_id int, genre_id int")
    assert sorted(tuple(r) for r in insert_if_absent(t2, s2, ["movie_id", "genre_id"]).collect()) == [(1, 16), (1, 18), (1, 35)]


def test_latest_rating_wins_with_null_and_nan_order(spark):
    rows = [
        (1, 1, 3.0, None), (1, 1, 4.0, 5),           # a null time ranks below every time
        (2, 2, None, 7), (2, 2, 1.0, 7),              # tie on time: null rating lowest
        (3, 3, float("nan"), 9), (3, 3, 5.0, 9),      # tie on time: NaN rating highest
        (4, 4, 2.0, 1), (4, 4, 2.0, 1),               # exact repeats count once
    ]
    df = spark.createDataFrame(rows, "userId int, movieId int, rating double, timestamp long")
    got = {(r["user_id"], r["movie_id"]): r["rating"] for r in staging.ratings_fact(df).collect()}
    assert got[(1, 1)] == 4.0 and got[(2, 2)] == 1.0 and got[(4, 4)] == 2.0
    assert got[(3, 3)] != got[(3, 3)]
    assert len(got) == 4
