"""License notices in texts, by ordered signature rules.

A text is reduced to its lower-case words with single spaces between them.  The
rules are regular expressions on that form: each license's names in each of the
forms in which notices use them.  A rule is tried only on texts that hold the
rule's keyword, a word that stands in all of its matches.  Where detections
overlap, one that lies within another of the same or a higher priority is
dropped, so "GNU Lesser General Public License" isn't reported as the plain GPL
too.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"(?<![^ ])(?:{})(?![^ ])"

# Phrases that always count, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# (label, keyword of the name, name in running text, short identifier), as words.
# The keyword is in every form of the name; that of the identifier is its first word.
_V = r"(?: version| v)? ?"
LICENSES = [
    ("0bsd", "0bsd", r"0bsd", r"0bsd"),
    ("0bsd", "bsd", r"zero clause bsd(?: licen[cs]e)?", r"zero clause bsd"),
    ("afl-3.0", "academic", rf"academic free license{_V}3(?: 0)?", r"afl 3 0"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public license(?:{_V}3(?: 0)?)?", r"agpl 3 0(?: only| or later)?"),
    ("apache-1.1", "apache", rf"apache(?: software)? license{_V}1 1", r"apache 1 1"),
    ("apache-2.0", "apache", rf"apache(?: software)? license{_V}2(?: 0)?", r"apache 2 0"),
    ("artistic-1.0", "artistic", rf"artistic license(?:{_V}1 0)?", r"artistic 1 0"),
    ("artistic-2.0", "artistic", rf"artistic license{_V}2(?: 0)?", r"artistic 2 0"),
    ("blueoak-1.0.0", "oak", r"blue oak model license(?: 1 0 0)?", r"blueoak 1 0 0"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e", r"bsd"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[cs]e)?", r"bsd 2 clause"),
    ("bsd-2-clause", "freebsd", r"freebsd licen[cs]e", r"freebsd"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: licen[cs]e)?", r"bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[cs]e)?", r"bsd 4 clause"),
    ("bsl-1.0", "boost", rf"boost software license(?:{_V}1(?: 0)?)?", r"bsl 1 0"),
    ("busl-1.1", "business", r"business source license(?: 1 1)?", r"busl 1 1"),
    ("cc-by-3.0", "attribution", r"creative commons attribution 3 0(?: \w+)? license", r"cc by 3 0"),
    ("cc-by-4.0", "attribution", r"creative commons attribution 4 0(?: international)?(?: public)?(?: license)?", r"cc by 4 0"),
    ("cc-by-sa-3.0", "attribution", r"creative commons attribution share ?alike 3 0(?: \w+)?(?: license)?", r"cc by sa 3 0"),
    ("cc-by-sa-4.0", "attribution", r"creative commons attribution share ?alike 4 0(?: international)?(?: license)?", r"cc by sa 4 0"),
    ("cc-by-nc-4.0", "attribution", r"creative commons attribution non ?commercial 4 0(?: international)?", r"cc by nc 4 0"),
    ("cc-by-nc-sa-4.0", "attribution", r"creative commons attribution non ?commercial share ?alike 4 0", r"cc by nc sa 4 0"),
    ("cc-by-nd-4.0", "attribution", r"creative commons attribution no ?derivatives 4 0", r"cc by nd 4 0"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?", r"cc0 1 0"),
    ("cddl-1.0", "distribution", rf"common development and distribution license(?:{_V}1 0)?", r"cddl 1 0"),
    ("cecill-2.1", "cecill", r"cecill(?: license)?(?: 2 1)?", r"cecill 2 1"),
    ("cpl-1.0", "common", rf"common public license(?:{_V}1 0)?", r"cpl 1 0"),
    ("ecl-2.0", "educational", rf"educational community license(?:{_V}2 0)?", r"ecl 2 0"),
    ("epl-1.0", "eclipse", rf"eclipse public license{_V}1(?: 0)?", r"epl 1 0"),
    ("epl-2.0", "eclipse", rf"eclipse public license(?:{_V}2(?: 0)?)?", r"epl 2 0"),
    ("eupl-1.2", "european", rf"european union public licen[cs]e(?:{_V}1 2)?", r"eupl 1 2"),
    ("gfdl-1.3", "documentation", rf"(?:gnu )?free documentation license(?:{_V}1 [123])?", r"gfdl 1 3(?: only| or later)?"),
    ("gpl", "general", r"(?:gnu )?general public license", r"gpl"),
    ("gpl-2.0", "general", rf"(?:gnu )?general public license{_V}2(?: 0)?", r"gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "general", rf"(?:gnu )?general public license{_V}3(?: 0)?", r"gpl 3 0(?: only| or later)?"),
    ("gpl-2.0", "gplv2", r"(?:gnu )?gplv2", r"gplv2"),
    ("gpl-3.0", "gplv3", r"(?:gnu )?gplv3", r"gplv3"),
    ("isc", "isc", r"isc license", r"isc"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public license(?:{_V}2(?: 1)?)?", r"lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public license{_V}3(?: 0)?", r"lgpl 3 0(?: only| or later)?"),
    ("lgpl-2.0", "library", rf"(?:gnu )?library general public license(?:{_V}2(?: 0)?)?", r"lgpl 2 0(?: only| or later)?"),
    ("lppl-1.3c", "latex", r"latex project public license(?: 1 3c)?", r"lppl 1 3c"),
    ("mit", "mit", r"mit(?: x11)? licen[cs]e", r"mit"),
    ("mit-0", "mit", r"mit no attribution(?: license)?", r"mit 0"),
    ("mpl-1.1", "mozilla", rf"mozilla public license{_V}1 1", r"mpl 1 1"),
    ("mpl-2.0", "mozilla", rf"mozilla public license(?:{_V}2(?: 0)?)?", r"mpl 2 0"),
    ("ms-pl", "microsoft", r"microsoft public license", r"ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license", r"ms rl"),
    ("ncsa", "illinois", r"university of illinois(?: ncsa)? open source license", r"ncsa"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database license(?: 1 0)?", r"odbl 1 0"),
    ("ofl-1.1", "font", rf"(?:sil )?open font license(?:{_V}1 1)?", r"ofl 1 1"),
    ("openssl", "openssl", r"openssl license", r"openssl"),
    ("osl-3.0", "open", rf"open software license(?:{_V}3 0)?", r"osl 3 0"),
    ("php-3.01", "php", rf"php license(?:{_V}3 01)?", r"php 3 01"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", r"postgresql"),
    ("psf-2.0", "python", r"python software foundation license(?: version 2)?", r"psf 2 0"),
    ("public-domain", "domain", r"public domain(?: dedication)?", r"public domain"),
    ("ruby", "ruby", r"ruby license", r"ruby"),
    ("sspl-1.0", "server", r"server side public license(?: version 1)?", r"sspl 1 0"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", r"unlicense"),
    ("upl-1.0", "universal", r"universal permissive license(?: 1 0)?", r"upl 1 0"),
    ("w3c", "w3c", r"w3c software(?: notice)?(?: and)? license", r"w3c"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)? license", r"zlib"),
    ("zpl-2.1", "zope", r"zope public license(?: version 2 1)?", r"zpl 2 1"),
]

# Identifiers that name software or an organisation as well: "available under Ruby" is no notice.
AMBIGUOUS = {"freebsd", "openssl", "postgresql", "ruby", "w3c", "zlib"}

_GRANTED = r"released|distributed|published|available|provided|covered|redistributed"
_TERMS = r"(?: the terms(?: and conditions)? of)?(?: the| an?)?"

# (priority, confidence, form); the first priority is the strongest.
FORMS = [
    (1, 1.0, r"spdx license identifier (?:{short})"),
    (2, 0.9, rf"(?:licen[cs]ed|{_GRANTED}) (?:under|by|according to){_TERMS} (?:{{name}})"),
    (2, 0.9, rf"licen[cs]ed under{_TERMS}(?: gnu)? (?:{{short}})"),
    (2, 0.9, rf"(?:{_GRANTED}) under{_TERMS}(?: gnu)? (?:{{clear}})"),
    (3, 0.8, r"(?:licen[cs]e|copying|permission) (?:is |the )?(?:{name})"),
    (4, 0.6, r"(?:{name})"),
]


def license_rules() -> list[tuple[str, str, int, float, str]]:
    """(label, keyword, priority, confidence, regular expression) of every form of every license."""
    return [(label, keyword if "{name}" in form else short.split()[0], priority, confidence,
             _WORD.format(form.format(name=name, short=short, clear=short)))
            for label, keyword, name, short in LICENSES for priority, confidence, form in FORMS
            if "{clear}" not in form or short not in AMBIGUOUS]


def signature_rules(spark: SparkSession) -> DataFrame:
    """Table of all rules."""
    return spark.createDataFrame(
        license_rules(), "label string, keyword string, priority int, confidence double, regex string")


def any_license() -> str:
    """Regular expression that finds something in every text in which a rule does.

    Every form ends in a name, or in an identifier after one of two words.
    """
    names, shorts = ("|".join(dict.fromkeys(license[i] for license in LICENSES)) for i in (2, 3))
    return _WORD.format(rf"{names}|(?:identifier|under{_TERMS}(?: gnu)?) (?:{shorts})")


def normal_words(text: Column) -> Column:
    """Lower-case words of a text between single spaces; '' for NULL.

    Other letters than A-Z change case too, which joins or splits no words.
    """
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _NOT_WORDS, " "))


def _phrase_places(words: Column, phrase: str) -> Column:
    """Word numbers at which a phrase starts."""
    parts = phrase.split()

    def places(listed: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(listed) - 1), lambda at: reduce(
            Column.__and__, [F.get(listed, at + i) == part for i, part in enumerate(parts)]))

    # The one-element array splits the text once instead of once for every word.
    found = F.transform(F.array(F.split(words, " ")), places)[0]
    return F.when(words.contains(phrase), found).otherwise(F.array().cast("array<int>"))


def detections(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Every license detection that no other suppresses.

    Columns: the key, ``label``, ``priority``, ``confidence``, and ``start`` and
    ``end`` in the text's normal form.
    """
    rules = signature_rules(documents.sparkSession)
    keywords = "|".join(sorted({rule[1] for rule in license_rules()}))
    about_licenses = (documents.select(F.col(key).alias("key"), normal_words(F.col(text)).alias("words"))
                      .filter(F.regexp_like("words", F.lit(any_license())))
                      .withColumn("row", F.monotonically_increasing_id()))
    matched = (about_licenses
               .withColumn("keyword", F.explode(F.array_distinct(
                   F.regexp_extract_all("words", F.lit(_WORD.format(keywords)), F.lit(0)))))
               .join(F.broadcast(rules), "keyword").filter(F.regexp_like("words", F.col("regex")))
               .select("key", "row", "label", "priority", "confidence", "regex", F.posexplode(F.arrays_zip(
                   F.transform(F.regexp_extract_all("words", F.col("regex"), F.lit(0)), F.length).alias("length"),
                   F.transform(F.split("words", F.col("regex"), -1), F.length).alias("gap"))).alias("n", "match"))
               .filter(F.col("match.length").isNotNull()))

    so_far = Window.partitionBy("row", "regex").orderBy("n")
    placed = (matched.repartition("row")
              .withColumn("end", F.sum(F.col("match.length") + F.col("match.gap")).over(so_far))
              .withColumn("start", F.col("end") - F.col("match.length")))
    before = (Window.partitionBy("row").orderBy("start", F.desc("end"), "priority", "label")
              .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.lit(False)
    for priority in sorted({form[0] for form in FORMS}):
        reach = F.max(F.when(F.col("priority") <= priority, F.col("end"))).over(before)
        covered = F.when(F.col("priority") == priority, F.coalesce(reach >= F.col("end"), F.lit(False))).otherwise(covered)
    return (placed.withColumn("covered", covered).filter(~F.col("covered"))
            .select(F.col("key").alias(key), "label", "priority", "confidence", "start", "end"))


def scan_licenses(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Every document with its license phrases, labels and a score.

    Columns: the key, ``n_words``, ``n_base`` (places of the PHRASES),
    ``first_word`` and ``last_word`` (where the first and last of them start,
    else NULL), ``base_labels``, ``labels`` (those and the rules', sorted) and
    ``score``: the highest confidence of a detection, 0.5 at least with a phrase
    and 0 without either.  NULL and empty texts have no words.  Rows with the
    same key share the rules' labels; rows without a key get the phrases only.
    """
    places = {label: f"at_{label}" for label in PHRASES.values()}
    everywhere = F.concat(*places.values())
    base = (documents.select(F.col(key).alias("key"), normal_words(F.col(text)).alias("words"))
            .select("key", F.when(F.col("words") == "", 0)
                    .otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1)
                    .cast("long").alias("n_words"),
                    *[_phrase_places(F.col("words"), phrase).alias(places[label])
                      for phrase, label in PHRASES.items()])
            .select("key", "n_words", F.size(everywhere).cast("long").alias("n_base"),
                    F.array_min(everywhere).cast("long").alias("first_word"),
                    F.array_max(everywhere).cast("long").alias("last_word"),
                    F.array_compact(F.array(*[F.when(F.size(column) > 0, F.lit(label))
                                              for label, column in places.items()])).alias("base")))
    ruled = (detections(documents, key, text).groupBy(F.col(key).alias("key"))
             .agg(F.collect_set("label").alias("found"), F.max("confidence").alias("confidence")))
    labels = F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))
    return (base.join(ruled, "key", "left")
            .select(F.col("key").alias(key), "n_words", "n_base", "first_word", "last_word",
                    F.array_join(F.sort_array("base"), ",").alias("base_labels"),
                    F.array_join(F.sort_array(labels), ",").alias("labels"),
                    F.greatest(F.coalesce("confidence", F.lit(0.0)),
                               F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score")))
