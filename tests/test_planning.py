"""Job validation, guessed titles and search planning on made-up requests."""

from __future__ import annotations

from leadsmith.operators import cities as ct
from leadsmith.operators import planning as pl


def test_job_validation(spark):
    jobs = spark.createDataFrame(
        [(1, " cafe ", " India　", None), (2, "  ", "India", 5), (3, "cafe", None, 5), (4, "cafe", "India", 0),
         (5, "cafe", "India", 201), (6, "cafe", "India", 200), (7, None, "", -3)],
        "job_id long, business_type string, country string, max_cities int",
    )
    got = {r.job_id: (r.business_type, r.country, r.max_cities, r.valid, r.reject_reason) for r in pl.valid_jobs(jobs).collect()}
    assert got == {
        1: ("cafe", "India", 30, True, None),
        2: ("", "India", 5, False, "blank business_type"),
        3: ("cafe", "", 5, False, "blank country"),
        4: ("cafe", "India", 0, False, "max_cities out of range"),
        5: ("cafe", "India", 201, False, "max_cities out of range"),
        6: ("cafe", "India", 200, True, None),
        7: ("", "", -3, False, "blank business_type"),
    }


def test_titles_and_plan(spark):
    pages = spark.createDataFrame([(1, " gaur-benna ", 0, "t", "<p/>")], "page_id long, country string, page_rank int, title string, html string")
    titles = {r.rank: r.title for r in ct.city_page_titles(pages).collect()}
    assert titles == {
        0: "List_of_cities_in_Gaur-Benna_by_population",
        1: "List_of_cities_and_towns_in_Gaur-Benna",
        2: "List_of_largest_cities_in_Gaur-Benna",
        3: "List_of_cities_in_Gaur-Benna",
        4: "list of cities in  gaur-benna  by population",
    }
    chosen = spark.createDataFrame([("Peru", 1, 1, 1, "Lima"), ("Peru", 1, 1, 2, "Cusco"), ("Peru", 1, 1, 3, "Ica")],
                                   "country string, page_id long, table_pos int, city_pos int, city string")
    jobs = spark.createDataFrame([(1, "coffee shop ", "PERU", 2), (2, "gym", "Chile", None)],
                                 "job_id long, business_type string, country string, max_cities int")
    plan = sorted((r.job_id, r.city_pos, r.city, r.url) for r in pl.plan_searches(pl.valid_jobs(jobs), chosen).collect())
    assert plan == [
        (1, 1, "Lima", "https://maps.lookup.test/maps/search/coffee+shop+in+Lima?hl=en&gl=in"),
        (1, 2, "Cusco", "https://maps.lookup.test/maps/search/coffee+shop+in+Cusco?hl=en&gl=in"),
        (2, 1, "Chile", "https://maps.lookup.test/maps/search/gym+in+Chile?hl=en&gl=in"),
    ]
    done = spark.createDataFrame([(1, "Cusco\n", None), (1, "  ", None), (2, "chile", None)], "job_id long, city string, completed_at timestamp")
    left = sorted((r.job_id, r.city) for r in pl.remaining_cities(pl.plan_searches(pl.valid_jobs(jobs), chosen), done).collect())
    assert left == [(1, "Lima"), (2, "Chile")]
