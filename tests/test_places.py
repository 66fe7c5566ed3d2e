"""Place normalisation on hand-derived cases."""

import pytest
from pyspark.sql import functions as F

from faultline.functions import places

# (properties_place, place_orig, place); the place texts are made up for the test.
CASES = [
    ("12 km SSW of Anchor Point, Alaska", "alaska", "alaska"),
    ("5km NW of The Geysers, CA", "ca", "california"),
    ("Rat Islands, Aleutian Islands, Alaska", "aleutian islands, alaska", "aleutian islands, alaska"),
    ("south of the Fiji Islands", "south of the fiji islands", "fiji"),
    ("east of the South Sandwich Islands", "east of the south sandwich islands", "south sandwich"),
    ("off the coast of Oregon", "off the coast of oregon", "oregon"),
    ("near the coast of central Chile", "near the coast of central chile", "chile"),
    ("off the coast of Northern California", "off the coast of northern california", "ern california"),
    ("Bay of Bengal", "bay of bengal", "bengal"),
    ("Sea of Okhotsk", "sea of okhotsk", "okhotsk"),
    ("Izu Islands, Japan region", "japan region", "japan"),
    ("Chile-Argentina border region", "chile-argentina border region", "chile-argentina"),
    ("Region Metropolitana", "region metropolitana", None),
    ("1960 Great Chilean Earthquake (Valdivia Earthquake)",
     "1960 great chilean earthquake (valdivia earthquake)", "chile"),
    ("Mid-Indian Ridge", "mid-indian ridge", "mid-indian ridge"),
    ("Lima,Peru", None, None),
    (None, None, None),
    ("12 km N of Tesh, Varessa ", "varessa ", "varessa "),
    ("10 km E of X, Varessa", None, None),
    ("a, b\nc", None, None),
]


@pytest.fixture(scope="module")
def normalized(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "properties_place string")
    df = df.withColumn("place_orig", places.place_orig(F.col("properties_place")))
    df = places.DEFAULT_RULES.annotate(df)
    return {r["properties_place"]: (r["place_orig"], r["place"]) for r in df.collect()}


@pytest.mark.parametrize("text,orig,place", CASES)
def test_place_rules(normalized, text, orig, place):
    assert normalized[text] == (orig, place)


def test_fixed_direction_rule_removes_whole_words(spark):
    df = spark.createDataFrame([("off the coast of northern varessa",), ("south of northgate",)], "o string")
    got = [r.place for r in places.FIXED_RULES.annotate(df, "o").collect()]
    assert got == ["varessa", "northgate"]


def test_ascii_word_boundary(spark):
    # An accented letter is not a word character, so "\w+" stops before it.
    df = spark.createDataFrame([("sea of kaltés",)], "o string")
    assert df.select(places.extract_first(F.col("o"), places.SEA_PATTERN)).first()[0] == "kalt"
