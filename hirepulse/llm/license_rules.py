"""License scan: ordered signature rules behind a keyword filter.

Every license family comes with a keyword and the ways its name is written. Each name
is looked for in several kinds of statement (a machine-readable tag, a grant, a notice,
the bare name). Further rules, each written for one license, know it by the wording of
its text, its notice or its web address. Only the rules whose keyword stands in the text
are tried. A bare name that also means other things counts only in texts with a license
word. Where detections overlap, one that lies inside a detection of a higher ranking
kind, or of the same kind but longer, is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirepulse.llm.text import WORD_CHARS, alnum_words, count_words, fold_case
from hirepulse.sources.tables import read_table

#: Label, keyword that starts a word in every writing of the name, and the name as a regular expression.
FAMILIES = (
    ("apache-1.1", "apache", r"apache(?: software)? licen[cs]e,? ?(?:version|v)?\.? ?1\.1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?:[ -]licen[cs]e)?,?[ -]?(?:version|v)?\.? ?2(?:\.0)?"),
    ("mit", "mit", r"mit(?:[ -]licen[cs]e)?"),
    ("mit-0", "mit", r"mit(?:-0| no attribution)"),
    ("gpl-2.0", "gpl", r"gpl[ -]?v?2(?:\.0)?"),
    ("gpl-3.0", "gpl", r"gpl[ -]?v?3(?:\.0)?"),
    ("gpl-2.0", "general", r"(?:gnu )?general public licen[cs]e,? (?:version|v)\.? ?2(?:\.0)?"),
    ("gpl-3.0", "general", r"(?:gnu )?general public licen[cs]e,? (?:version|v)\.? ?3(?:\.0)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[cs]e(?:,? (?:version|v)\.? ?3(?:\.0)?)?"),
    ("agpl-3.0", "agpl", r"agpl(?:[ -]?v?3(?:\.0)?)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[cs]e,? (?:version|v)\.? ?2\.1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[cs]e,? (?:version|v)\.? ?3(?:\.0)?"),
    ("lgpl-2.1", "lgpl", r"lgpl[ -]?v?2\.1"),
    ("lgpl-3.0", "lgpl", r"lgpl[ -]?v?3(?:\.0)?"),
    ("bsd-2-clause", "bsd", r"(?:(?:simplified|2-clause) bsd|bsd[ -]2-clause)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:(?:new|modified|3-clause) bsd|bsd[ -]3-clause)(?: licen[cs]e)?"),
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "bsd", r"zero-clause bsd"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e,? (?:version|v)?\.? ?1\.1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e(?:,? (?:version|v)?\.? ?2(?:\.0)?)?"),
    ("mpl-2.0", "mpl", r"mpl[ -]?v?2(?:\.0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e,? ?-? ?(?:version|v)?\.? ?1(?:\.0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e,? ?-? ?(?:version|v)?\.? ?2(?:\.0)?"),
    ("cddl-1.0", "cddl", r"cddl(?:[ -]?v?1(?:\.0)?)?"),
    ("eupl-1.2", "eupl", r"eupl(?:[ -]?v?1\.2)?"),
    ("isc", "isc", r"isc(?: licen[cs]e)?"),
    ("zlib", "zlib", r"zlib(?:/libpng)?(?: licen[cs]e)?"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e(?:,? ?-? ?(?:version|v)?\.? ?1(?:\.0)?)?"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e(?:,? (?:version|v)?\.? ?2(?:\.0)?)?"),
    ("ofl-1.1", "sil", r"sil open font licen[cs]e(?:,? (?:version|v)?\.? ?1\.1)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("odbl-1.0", "odbl", r"odbl(?:[ -]?v?1(?:\.0)?)?"),
    ("cc0-1.0", "cc0", r"cc0(?:[ -]1\.0)?"),
    ("cc-by-4.0", "cc", r"cc[ -]by[ -]4\.0"),
    ("cc-by-3.0", "cc", r"cc[ -]by[ -]3\.0"),
    ("cc-by-sa-4.0", "cc", r"cc[ -]by-sa[ -]4\.0"),
    ("cc-by-sa-3.0", "cc", r"cc[ -]by-sa[ -]3\.0"),
    ("cc-by-nd-4.0", "cc", r"cc[ -]by-nd[ -]4\.0"),
    ("cc-by-nc-4.0", "cc", r"cc[ -]by-nc[ -]4\.0"),
    ("cc-by-nc-sa-4.0", "cc", r"cc[ -]by-nc-sa[ -]4\.0"),
    ("cc-by-nc-nd-4.0", "cc", r"cc[ -]by-nc-nd[ -]4\.0"),
    ("cc-by-4.0", "creative", r"creative commons attribution 4\.0"),
    ("cc-by-sa-4.0", "creative", r"creative commons attribution-sharealike 4\.0"),
    ("cc-by-nc-4.0", "creative", r"creative commons attribution-noncommercial 4\.0"),
)
#: Kinds of statement by falling rank: how the name stands in it, and how sure it is.
STATEMENTS = (
    (r"spdx-license-identifier: ?{}", 1.0),
    (r"(?:re)?licen[cs]ed under (?:the )?(?:terms of )?(?:the )?{}", 0.95),
    (r"(?:released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?{}", 0.95),
    (r"(?:subject to|governed by|under) the (?:terms of )?(?:the )?{}", 0.8),
    (r"licen[cs]e ?[:=] ?[\"']?{}", 0.8),
    (r"{}", 0.5),
)


def up_to(stops: str, then: str) -> str:
    """Pattern: ``then`` stands where the first of ``stops`` does, however far away."""
    return rf"(?:(?!{stops})[\s\S])*+{then}"


GRANT = "permission is hereby granted, free of charge"
FORMS = "redistribution and use in source and binary forms"
#: The text after the opening belongs to this license until its disclaimer or the next opening.
MIT_ENDS = f"furnished to do so|{GRANT}"
BSD_ENDS = f"all advertising materials|used to endorse|this software is provided|{FORMS}|{GRANT}"
ISC = r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted"
PUBLISHED = r"as published by the free software foundation[;,:]? (?:either )?version"
#: Wording of license texts and their notices, each license's own: label, keyword, pattern.
BODIES = (
    ("mit", "permission", rf"{GRANT}(?!, to any person or organization)(?!, to any person obtaining a copy of the font)"
     rf"(?!{up_to(MIT_ENDS, r'furnished to do so[.] the software is provided')})"),
    ("mit-0", "permission", rf"{GRANT}(?={up_to(MIT_ENDS, r'furnished to do so[.] the software is provided')})"),
    ("bsl-1.0", "permission", rf"{GRANT}, to any person or organization obtaining a copy"),
    ("ofl-1.1", "permission", rf"{GRANT}, to any person obtaining a copy of the font software"),
    ("isc", "permission", rf"{ISC}, provided"),
    ("0bsd", "permission", rf"{ISC}(?!, provided)"),
    ("postgresql", "permission", r"permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee"),
    ("gfdl-1.1", "permission", r"permission is granted to copy, distribute and/or modify this document under the terms of the gnu free documentation license,? version 1\.1"),
    ("gfdl-1.2", "permission", r"permission is granted to copy, distribute and/or modify this document under the terms of the gnu free documentation license,? version 1\.2"),
    ("gfdl-1.3", "permission", r"permission is granted to copy, distribute and/or modify this document under the terms of the gnu free documentation license,? version 1\.3"),
    ("bsd-2-clause", "redistribution", rf"{FORMS}(?!{up_to(BSD_ENDS, '(?:all advertising materials|used to endorse)')})"),
    ("bsd-3-clause", "redistribution", rf"{FORMS}(?={up_to(BSD_ENDS, 'used to endorse')})"),
    ("bsd-4-clause", "redistribution", rf"{FORMS}(?={up_to(BSD_ENDS, 'all advertising materials')})"),
    ("bsd-3-clause-clear", "patent", r"no express or implied licenses to any party's patent rights are granted by this license"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"you just do what the fuck you want to"),
    ("beerware", "beer", r"you can buy me a beer in return"),
    ("json", "evil", r"the software shall be used for good, not evil"),
    ("gpl-2.0", "general", rf"gnu general public license {PUBLISHED} 2"),
    ("gpl-3.0", "general", rf"gnu general public license {PUBLISHED} 3"),
    ("lgpl-2.0", "library", rf"gnu library general public license {PUBLISHED} 2"),
    ("lgpl-2.1", "lesser", rf"gnu lesser general public license {PUBLISHED} 2\.1"),
    ("lgpl-3.0", "lesser", rf"gnu lesser general public license {PUBLISHED} 3"),
    ("agpl-3.0", "affero", rf"gnu affero general public license {PUBLISHED} 3"),
    ("gpl-3.0", "copyleft", r"the gnu general public license is a free, copyleft license for software and other kinds of works"),
    ("agpl-3.0", "copyleft", r"the gnu affero general public license is a free, copyleft license for software and other kinds of works"),
    ("lgpl-3.0", "incorporates", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("apache-1.1", "apache", r"this product includes software developed by the apache software foundation"),
    ("apache-2.0", "apache", r"apache\.org/licenses/license-2\.0"),
    ("apache-2.0", "contributor", r"each contributor hereby grants to you a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public license version 1\.1"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license, v\. 2\.0"),
    ("mpl-2.0", "mozilla", r"mozilla\.org/mpl/2\.0"),
    ("epl-1.0", "eclipse", r"eclipse\.org/legal/epl-v10"),
    ("epl-2.0", "eclipse", r"eclipse\.org/legal/epl-(?:v20|2\.0)"),
    ("cddl-1.0", "cddl", r"common development and distribution license \(cddl\)(?:,? version 1\.0)?"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("php-3.01", "php", r"this product includes php software, freely available from"),
    ("python-2.0", "psf", r"this license agreement is between the python software foundation \(\"?psf\"?\)"),
    ("artistic-1.0", "artistic", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2.0", "artistic", r"this license establishes the terms under which a given free software package may be copied"),
    ("lppl-1.3c", "latex", r"under the conditions of the latex project public license,? (?:either )?version 1\.3c?"),
    ("ms-pl", "microsoft", r"microsoft public license(?: \(ms-pl\))?"),
    ("upl-1.0", "universal", r"the universal permissive license(?: \(upl\))?,? version 1\.0"),
    ("osl-3.0", "open", r"licensed under the open software license version 3\.0"),
    ("afl-3.0", "academic", r"licensed under the academic free license version 3\.0"),
    ("ecl-2.0", "educational", r"licensed under the educational community license,? version 2\.0"),
    ("mulanpsl-2.0", "mulan", r"licensed under mulan psl v2"),
    ("busl-1.1", "business", r"business source license 1\.1"),
    ("sspl-1.0", "server", r"server side public license,? (?:version|v)\.? ?1"),
    ("elastic-2.0", "elastic", r"elastic license(?: v?| version )2\.0"),
    ("cc0-1.0", "creativecommons", r"creativecommons\.org/publicdomain/zero/1\.0"),
    ("cc-by-3.0", "creativecommons", r"creativecommons\.org/licenses/by/3\.0"),
    ("cc-by-4.0", "creativecommons", r"creativecommons\.org/licenses/by/4\.0"),
    ("cc-by-sa-3.0", "creativecommons", r"creativecommons\.org/licenses/by-sa/3\.0"),
    ("cc-by-sa-4.0", "creativecommons", r"creativecommons\.org/licenses/by-sa/4\.0"),
    ("cc-by-nc-4.0", "creativecommons", r"creativecommons\.org/licenses/by-nc/4\.0"),
    ("cc-by-nd-4.0", "creativecommons", r"creativecommons\.org/licenses/by-nd/4\.0"),
    ("cc-by-nc-sa-4.0", "creativecommons", r"creativecommons\.org/licenses/by-nc-sa/4\.0"),
    ("cc-by-nc-nd-4.0", "creativecommons", r"creativecommons\.org/licenses/by-nc-nd/4\.0"),
    ("mit", "opensource", r"opensource\.org/licenses?/mit"),
    ("bsd-2-clause", "opensource", r"opensource\.org/licenses?/bsd-2-clause"),
    ("bsd-3-clause", "opensource", r"opensource\.org/licenses?/bsd-3-clause"),
    ("gpl-2.0", "gnu", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("gpl-3.0", "gnu", r"gnu\.org/licenses/gpl-3\.0"),
    ("lgpl-2.1", "gnu", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("lgpl-3.0", "gnu", r"gnu\.org/licenses/lgpl-3\.0"),
    ("agpl-3.0", "gnu", r"gnu\.org/licenses/agpl-3\.0"),
)
#: Rank and sureness of these.
BODY_RANK, BODY_SURE = 5, 0.9
#: Labels whose bare names also mean other things; these count only in a text with one of LICENSE_WORDS.
AMBIGUOUS = {"apache-2.0", "mit", "isc", "zlib", "mpl-2.0"}
LICENSE_WORDS = r"(?i)licen[cs]e|spdx|copyright|(?:released|distributed) under"
#: What a space in a pattern stands for: blanks, or line ends with the comment marks that open the next line.
GAP = r"(?:[^\S\n]*+(?:\n[^\S\n]*+(?:(?:[#*;%>]++|//++|--++)[^\S\n]*+)?+)++|[^\S\n]++)"
#: Phrases that count wherever their words follow each other, and their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))


def spaced(pattern: str) -> str:
    """The pattern with its spaces matching any gap between words, so that wrapped notices match."""
    return pattern.replace("[ -]", f"(?:{GAP}|-)").replace(" ", GAP)


def rule_table(spark: SparkSession) -> DataFrame:
    """All rules: number, keyword, label, rank (higher wins), sure, pattern, and whether the text needs a license word besides."""
    end = f"(?![{WORD_CHARS}])"
    rows = [
        (keyword, label, len(STATEMENTS) - i, sure, f"(?i)(?<![{WORD_CHARS}])" + spaced(form.format(f"(?:{name})")) + end, form == "{}" and label in AMBIGUOUS)
        for label, keyword, name in FAMILIES
        for i, (form, sure) in enumerate(STATEMENTS)
    ]
    rows += [(keyword, label, BODY_RANK, BODY_SURE, f"(?i)(?<![{WORD_CHARS}])" + spaced(body) + end, False) for label, keyword, body in BODIES]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "rule int, keyword string, label string, rank int, sure double, pattern string, needs_word boolean")


def phrase_places(words: str) -> str:
    """SQL: array of (at, label) for each place of a phrase in an array of words."""
    parts = []
    for phrase, label in PHRASES:
        same = " and ".join(f"get({words}, i + {k}) = '{w}'" for k, w in enumerate(phrase.split()))
        parts.append(f"transform(filter(sequence(0, size({words})), i -> {same}), i -> struct(cast(i as long) as at, '{label}' as label))")
    return f"concat({', '.join(parts)})"


def place_matches(pieces: DataFrame) -> DataFrame:
    """Add start and stop of each match, in characters from 1, to rows of a rule's matches in a text.

    ``at`` numbers the matches, ``piece`` has the lengths of a match and of the gap before it. Their
    running sum is divided by the number of equal documents, whose rows fall together.
    """
    matches = Window.partitionBy("doc_id", "twin", "rule").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    ends = F.sum(F.col("piece.gap") + F.col("piece.found")).over(matches)
    copies = F.count_if(F.col("at") == 0).over(matches)
    stop = (F.lit(1) + F.floor(ends / copies)).cast("int")
    return pieces.withColumn("stop", stop).withColumn("start", F.col("stop") - F.col("piece.found"))


def inside_another() -> Column:
    """Whether a match lies inside one of a higher rank, or inside a longer one of its own rank, in the same document."""
    starts = Window.partitionBy("doc_id", "twin").orderBy("start")
    before = starts.rangeBetween(Window.unboundedPreceding, -1)
    inside = F.lit(False)
    for rank in range(1, len(STATEMENTS) + 1):
        stop = F.when(F.col("rank") == rank, F.col("stop"))
        reached, reached_before = F.max(stop).over(starts), F.max(stop).over(before)
        same = (F.col("rank") == rank) & ((reached > F.col("stop")) | F.coalesce(reached_before >= F.col("stop"), F.lit(False)))
        inside |= F.coalesce(((F.col("rank") < rank) & (reached >= F.col("stop"))) | same, F.lit(False))
    return inside


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row a document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, detections.

    ``detections`` lists what the rules found and nothing suppressed (start, stop, label,
    rank, sure; in characters). Base labels come from PHRASES and always stay. ``score`` is
    the surest detection's, at least 0.5 with a base label, 0 without any label. Null counts
    as empty text; repeated rows stay.
    """
    keywords = "|".join(sorted({keyword for _, keyword, _ in FAMILIES + BODIES}, key=len, reverse=True))
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id", F.xxhash64("text").alias("twin"), count_words(text, f"[^{WORD_CHARS}]").alias("n_words"), text.alias("text"),
        F.array_distinct(F.regexp_extract_all(fold_case(text), F.lit(f"(?<![{WORD_CHARS}])(?:{keywords})"), F.lit(0))).alias("found"),
    )
    licensed = F.when(F.size("found") > 0, F.col("text").rlike(LICENSE_WORDS)).otherwise(False)
    tried = (
        counted.withColumn("licensed", licensed)
        .select("*", F.explode(F.concat(F.array(F.lit(None).cast("string")), "found")).alias("word"))
        .join(F.broadcast(rule_table(docs.sparkSession)), (F.col("word") == F.col("keyword")) & (F.col("licensed") | ~F.col("needs_word")), "left")
    )
    lengths = "zip_with(matches, split(text, pattern), (found, gap) -> struct(length(gap) as gap, length(found) as found))"
    phrased = F.col("word").isNull() & F.col("text").rlike("(?i)license")
    hits = (
        tried.withColumn("words", F.when(phrased, alnum_words(fold_case(F.col("text")))))
        .withColumn("places", F.when(F.col("words").isNotNull(), F.expr(phrase_places("words"))))
        .withColumn("matches", F.when(F.col("pattern").isNotNull(), F.regexp_extract_all("text", F.col("pattern"), F.lit(0))))
        .where("word is null or size(matches) > 0")
        .select(
            "doc_id", "twin", "n_words", "places", F.col("word").isNull().alias("itself"), "rule", "label", "rank", "sure",
            F.posexplode_outer(F.expr(lengths)).alias("at", "piece"),
        )
        .where("itself or piece.found is not null")
        .repartition("doc_id", "twin")
    )
    hits = place_matches(hits)
    detection = F.when(F.col("start").isNotNull() & ~inside_another(), F.struct("start", "stop", "label", "rank", "sure"))
    return (
        hits.withColumn("detection", detection)
        .groupBy("doc_id", "twin")
        .agg(
            F.first("n_words").alias("n_words"), F.first("places", ignorenulls=True).alias("places"),
            F.collect_set("detection").alias("detections"), F.count_if("itself").cast("int").alias("rows"),
        )
        .withColumn("places", F.coalesce("places", F.expr("array()").cast("array<struct<at:bigint,label:string>>")))
        .withColumn("rows", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        .select(
            "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
            F.array_min("places.at").alias("first_word"), F.array_max("places.at").alias("last_word"),
            F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union("places.label", "detections.label")), ",").alias("labels"),
            F.greatest(
                F.coalesce(F.array_max("detections.sure"), F.lit(0.0)), F.when(F.size("places") > 0, 0.5).otherwise(0.0)
            ).alias("score"),
            "detections",
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("detections")
