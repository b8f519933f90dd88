"""Wording of any length that recurs across articles.

Lengths double: the places where a phrase of n words recurs give those of 2n words, since
both halves must recur.  The lengths between are looked at only where they matter.  If
all places that share n words go on alike for n more, no phrase between can end there, and
if the same word comes before all of them, none can begin there.  So a long copied passage
is followed from its first words only.

Only words and counts need to move for the shortest phrases, which are most of the work:
places are listed once it is known which phrases recur.  Articles with the same texts are
followed once, with their number as ``weight``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.text import words
from wordtally.session import run_folder

SHORTEST = 3
BREAK = "|"  # between the texts of an article; no word has this character


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back."""
    folder = run_folder(df.sparkSession, "phrases")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _wordings(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """(text, weight, wording): the different texts of an article in one row, and how many articles have just these."""
    texts = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("article"), words(text_col).alias("words")).where(F.size("words") >= SHORTEST)
    articles = texts.select("article", F.array_join("words", " ").alias("text")).groupBy("article").agg(F.array_join(F.sort_array(F.collect_set("text")), f" {BREAK} ").alias("wording"))
    return articles.groupBy("wording").agg(F.count("*").alias("weight")).select(F.monotonically_increasing_id().alias("text"), "weight", "wording")


def _recurring(places: DataFrame, least_articles: int) -> DataFrame:
    """``places`` of phrases that enough articles hold, with their number as ``held``."""
    held = places.select("phrase", "text", "weight").distinct().groupBy("phrase").agg(F.sum("weight").alias("held")).where(F.col("held") >= least_articles)
    return places.join(held, "phrase")


def _shortest(texts: DataFrame, least_articles: int) -> DataFrame:
    """The places of recurring phrases of ``SHORTEST`` words, with the word before each."""
    def names(words: Column) -> Column:
        word = lambda i: F.get(words, i)
        whole = lambda i: ~F.exists(F.slice(words, i + 1, SHORTEST), lambda w: w == BREAK)
        before = lambda i: F.when((i > 0) & (word(i - 1) != BREAK), F.xxhash64(word(i - 1)))
        return F.transform(F.sequence(F.lit(0), F.size(words) - SHORTEST), lambda i: F.when(whole(i), F.struct(
            F.xxhash64(*(word(i + k) for k in range(SHORTEST))).alias("phrase"), before(i).alias("before"))))

    once = F.transform(F.array(F.split("wording", " ")), names)  # so that a text is split once, not for each of its words
    named = texts.select("text", "weight", F.get(once, F.lit(0)).alias("names"))
    held = named.select("weight", F.explode(F.array_distinct("names.phrase")).alias("phrase")).where("phrase is not null")
    held = held.groupBy("phrase").agg(F.sum("weight").alias("held")).where(F.col("held") >= least_articles)
    places = named.select("text", "weight", F.posexplode("names").alias("place", "name")).where("name is not null")
    return places.select("text", "weight", "place", "name.before", "name.phrase").join(held, "phrase")


def _joined(first: DataFrame, steps: Column, second: DataFrame) -> DataFrame:
    """Places of the longer phrases that a phrase and another one, ``steps`` words further on, make up together."""
    ahead = second.select("text", F.col("place").alias("at"), F.col("phrase").alias("next"))
    met = first.select("text", "weight", "place", "before", "phrase", steps.alias("steps")).withColumn("at", F.col("place") + F.col("steps")).join(ahead, ["text", "at"])
    return met.select("text", "weight", "place", "before", "steps", F.xxhash64("phrase", "next", "steps").alias("phrase"))


def _whole(places: DataFrame, doubled: DataFrame, length: int, least_articles: int) -> DataFrame:
    """Phrases of ``length`` to 2 * ``length`` - 1 words that no further word keeps in equally many articles."""
    after = doubled.select("text", "place", F.col("held").alias("later"))
    known = places.join(after, ["text", "place"], "left")
    led = (F.min("before") == F.max("before")) & (F.count("before") == F.count("*"))
    open_ = known.groupBy("phrase").agg(F.bool_and(F.col("later").eqNullSafe(F.col("held"))).alias("alike"), led.alias("led")).where("not alike and not coalesce(led, false)")
    short = known.join(open_.select("phrase"), "phrase", "left_semi")
    longer = _recurring(_joined(short, F.explode(F.sequence(F.lit(1), F.lit(length - 1))), places), least_articles)
    columns = ["text", "weight", "place", "before", "phrase", "held", "steps"]
    ends = short.where("later is not null").withColumn("phrase", F.lit(None).cast("bigint")).withColumn("held", F.col("later")).withColumn("steps", F.lit(length))
    sized = short.withColumn("steps", F.lit(0)).select(columns).union(longer.select(columns)).union(ends.select(columns))
    following = F.coalesce(F.lead("held").over(Window.partitionBy("text", "place").orderBy("steps")), F.lit(0))
    by_text = sized.withColumn("following", following).where("phrase is not null").groupBy("phrase", "before", "text", "weight").agg(
        F.max("following").alias("following"), F.max("held").alias("n_articles"), F.min(F.struct("place", "steps")).alias("at"))
    by_word = by_text.groupBy("phrase", "before").agg(F.sum("weight").alias("n"), F.max("following").alias("following"), F.max("n_articles").alias("n_articles"),
                                                      F.min(F.struct("text", "at.place", "at.steps")).alias("example"))
    found = by_word.groupBy("phrase").agg(F.max(F.when(F.col("before").isNotNull(), F.col("n")).otherwise(0)).alias("led"), F.max("following").alias("following"),
                                          F.max("n_articles").alias("n_articles"), F.min("example").alias("example"))
    return found.where("following < n_articles and led < n_articles").select("example.text", "example.place", (F.col("example.steps") + length).cast("bigint").alias("n_words"), "n_articles")


def recurring_phrases(df: DataFrame, least_articles: int = 5, text_col: str = "description", id_col: str = "article_id") -> DataFrame:
    """``[phrase, n_words, n_articles]``: phrases of three words or more that ``least_articles`` articles hold.

    An article counts once however often it was delivered.  A phrase is left out when one more
    word before or after it is found in equally many articles.  Phrases are compared by 64-bit
    hashes.  The number of jobs grows with the logarithm of the longest phrase.
    """
    texts = _stored(_wordings(df, text_col, id_col))
    places, length, found = _stored(_shortest(texts, least_articles)), SHORTEST, None
    while found is None or not places.isEmpty():
        doubled = _stored(_recurring(_joined(places, F.lit(length), places).drop("steps"), least_articles))
        whole = _stored(_whole(places, doubled, length, least_articles))
        found = whole if found is None else found.union(whole)
        places, length = doubled, 2 * length
    wording = F.array_join(F.slice(F.split("wording", " "), F.col("place") + 1, F.col("n_words").cast("int")), " ")
    return texts.join(found, "text").select(wording.alias("phrase"), "n_words", "n_articles")
