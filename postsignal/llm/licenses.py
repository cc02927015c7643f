"""Detect the licence of every file in a set of repositories, using only DataFrame functions.

Licence files, and the headers and other notices in all files, are matched to templates by the cosine similarity of
their sparse TF-IDF vectors. An unmatched file inherits from the nearest ancestor directory with a licence file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsignal.llm.license_templates import RIGHTS_RESERVED, builtin_full_texts
from postsignal.llm.scratch import materialize
from postsignal.operators.lookup import Lookup
from postsignal.operators.sizing import spread

# SPDX value for a licence that could not be determined.
UNRECOGNISED = "NOASSERTION"

LICENSE_FILE_NAME = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]+(\.\d+)?)?(\.(txt|md|rst|lesser|lib|mit|bsd))?\z"
NOTICE_WORDS = "licen[cs]|copyright|rights reserved|permission|redistribut|public domain|free software|warrant"
COMMENT_START = r"[ \t]*+(?:#|//|/\*|\*|--|;|%|<!--)"
# Consecutive lines that are comments or contain a notice word. Possessive quantifiers avoid a stack overflow on long texts.
PASSAGE = rf"(?md)(?:^(?:{COMMENT_START}|(?=.*?(?:{NOTICE_WORDS}))).*+\n?)++"
NOTICE_LINE = rf"(?md:^(?=.*?(?:{NOTICE_WORDS})).*+\n?)"
NOTICE_RUN = rf"{NOTICE_LINE}++"
WORD = r"\p{L}++|\p{N}++(?:\.\p{N}++)?"


def scan_licenses(
    files: DataFrame,
    templates: DataFrame,
    min_cosine: float = 0.5,
    full_texts: DataFrame | None = None,
) -> DataFrame:
    """Detect licences from ``text``, returning one row per distinct ``doc_id``, ``repository`` and ``path``.

    ``templates`` has ``license`` and ``text`` columns, with any number of rows per licence. ``full_texts`` defaults to
    the built-in texts and also has a ``title``, which a passage must contain to match that text. Output columns:

    - ``license`` and ``cosine``: the best match scoring at least ``min_cosine``. Ties are broken by name, and any
      licence that the file grants takes precedence over "all rights reserved";
    - ``origin``: "notice", "license_file", "inherited", or null for a file without a licence;
    - ``license_path``: the file that declares the licence;
    - ``declared``: every licence that is the best match for a passage of the file itself.

    Each comment block is scored as a whole, as is each run of notice lines in it and each individual notice line. A
    nested match is dropped if an enclosing passage matches a licence at least as well. If the whole block matches the
    same licence, the block's cosine is reported.

    The full text is searched for notices, regardless of length. An unmatched licence file, including a null or empty
    one, is "NOASSERTION", as are the files that inherit from it. Files with a null repository or path are excluded
    from inheritance. Rows are deduplicated, null ids are kept, and templates with a null field or no words are ignored.
    Other columns are not read, and empty input returns no rows.
    """
    key_cols = ["doc_id", "repository", "path"]
    files = spread(files.select(*key_cols, "text"), "doc_id").withColumns(
        {
            "file": F.unhex(F.md5(F.to_json(F.struct(*key_cols)))),
            "is_license_file": F.coalesce(
                F.col("path").rlike(LICENSE_FILE_NAME), F.lit(False)
            ),
        }
    )
    full_texts = (
        builtin_full_texts(files.sparkSession) if full_texts is None else full_texts
    )
    declared_licenses = _detect_declared_licenses(
        files, templates, full_texts, min_cosine
    )
    file_licenses = (
        files.drop("text").distinct().join(declared_licenses, "file", "left")
    )
    own_license = F.coalesce("license", F.when(F.col("is_license_file"), UNRECOGNISED))
    file_licenses = materialize(
        file_licenses.drop("file").withColumns(
            {"license": own_license, "directory": _parent_directory(F.col("path"))}
        ),
        "files",
    )

    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.col("license").isNotNull(), "notice")
        .when(F.col("nearest").isNotNull(), "inherited")
    )
    resolved = F.when(
        F.col("license").isNotNull(), F.struct("license", "path", "cosine")
    ).otherwise(F.col("nearest"))
    return (
        Lookup(_find_nearest_licenses(file_licenses), "repository", "directory")
        .attach(file_licenses)
        .select(
            *key_cols,
            resolved["license"].alias("license"),
            resolved["cosine"].alias("cosine"),
            origin.alias("origin"),
            resolved["path"].alias("license_path"),
            F.coalesce("declared", F.array()).alias("declared"),
        )
    )


def _best_match(*fields: str, first: Sequence[str] = ()) -> Column:
    """Aggregate to the ``fields`` of a group's top row, ordered by ``first``, descending ``cosine``, then ``fields``."""
    rank = -F.round(F.coalesce("cosine", F.lit(0.0)), 9)
    return F.min(F.struct(*first, rank.alias("rank"), *fields)).dropFields(
        *first, "rank"
    )


def _term_frequencies(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per text and unigram or bigram, with the sublinear term frequency ``tf`` = 1 + log(count)."""
    words = F.col("words")
    n_bigrams = F.greatest(F.size("words") - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    tokenised = texts.select(
        *key_cols, F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0).alias("words")
    )
    terms = tokenised.select(
        *key_cols, F.explode(F.concat(words, bigrams)).alias("term")
    )
    return terms.groupBy(*key_cols, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_term_index(templates: DataFrame) -> DataFrame:
    """Build an inverted index of template terms, each with its ``idf`` and ``postings`` of L2-normalised weights."""
    unique_templates = (
        templates.select(
            "license", "text", F.xxhash64("license", "text").alias("template")
        )
        .dropna()
        .distinct()
    )
    terms = _term_frequencies(unique_templates, "template", "license")
    idf = terms.groupBy("term").agg(
        (1 + F.log((1 + unique_templates.count()) / (1 + F.count("*")))).alias("idf")
    )
    weights = materialize(
        terms.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf")),
        "template-terms",
    )
    norms = weights.groupBy("template").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    posting = F.struct(
        "template",
        "license",
        (F.col("weight") / F.col("norm")).alias("template_weight"),
    )
    index = (
        weights.join(norms, "template")
        .groupBy("term", "idf")
        .agg(F.collect_list(posting).alias("postings"))
    )
    return materialize(index, "term-index")


def _match_templates(
    passages: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and its ``cosine`` for each ``passage`` scoring at least ``min_cosine``.

    Out-of-vocabulary terms get the minimum idf of 1, so that copyright holders' names do not prevent a match.
    """
    terms = Lookup(_build_term_index(templates), "term").attach(
        _term_frequencies(passages, "passage")
    )
    weighted = terms.withColumn("weight", F.col("tf") * F.coalesce("idf", F.lit(1.0)))
    norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("passage")))
    weight_pairs = weighted.withColumn("weight", F.col("weight") / norm).select(
        "passage", "weight", F.inline("postings")
    )
    cosine = F.least(
        F.sum(F.col("weight") * F.col("template_weight")), F.lit(1.0)
    ).alias("cosine")
    candidates = (
        weight_pairs.groupBy("passage", "template", "license")
        .agg(cosine)
        .filter(F.col("cosine") >= min_cosine)
    )
    return (
        candidates.groupBy("passage")
        .agg(_best_match("license", "cosine").alias("best"))
        .select("passage", "best.*")
    )


def _match_full_texts(
    passages: DataFrame, full_texts: DataFrame, min_cosine: float
) -> DataFrame:
    """Match passages to full licence texts with ``_match_templates``, requiring the passage to contain the title.

    The title is required because related licences share most of their text. Full texts are indexed separately, since
    indexing them with the notices would raise the idf of common words.
    """

    def normalise_text(col_name: str) -> Column:
        return F.concat_ws(
            " ",
            F.lit(""),
            F.regexp_extract_all(F.lower(col_name), F.lit(WORD), 0),
            F.lit(""),
        )

    titles = F.broadcast(
        full_texts.select("license", normalise_text("title").alias("title"))
    )
    title_matches = passages.withColumn("words", normalise_text("text")).join(
        titles, F.col("words").contains(F.col("title"))
    )
    title_matches = materialize(
        title_matches.select("passage", "text", "license"), "titled-passages"
    )
    best_matches = _match_templates(
        title_matches.drop("license").dropDuplicates(["passage"]),
        full_texts,
        min_cosine,
    )
    return best_matches.join(title_matches, ["passage", "license"], "semi")


def _extract_passages(files: DataFrame) -> DataFrame:
    """Extract passages at each ``depth``: 0 for a licence file, 1 for a block, 2 for a run of notice lines, 3 for a line.

    ``file``, ``block`` and ``run`` identify the enclosing passages at depths 0, 1 and 2 respectively.
    """
    text, depth = F.col("text"), F.col("depth")
    blocks = F.filter(
        F.regexp_extract_all(text, F.lit(PASSAGE), 0),
        lambda passage: passage.rlike(NOTICE_WORDS),
    )
    top_level = F.concat(
        F.array(F.when(F.col("is_license_file"), text)), F.array_distinct(blocks)
    )
    passages = files.withColumn("text", F.lower(text)).select(
        "file", F.posexplode(top_level).alias("place", "text")
    )
    passages = passages.dropna(subset="text").select(
        "file", "text", F.least("place", F.lit(1)).alias("depth")
    )
    for level, scope, pattern in ((1, "block", NOTICE_RUN), (2, "run", NOTICE_LINE)):
        parts = F.when(
            (depth == level) & text.rlike(r"(?s)\n."),
            F.regexp_extract_all(text, F.lit(pattern), 0),
        )
        text_and_parts = F.concat(
            F.array(text), F.array_distinct(parts.otherwise(F.array()))
        )
        passages = passages.withColumn(scope, F.xxhash64(text))
        passages = passages.select(
            *passages.drop("text").columns,
            F.posexplode(text_and_parts).alias("place", "text"),
        )
        passages = passages.withColumn(
            "depth", depth + F.least("place", F.lit(1))
        ).drop("place")
    return passages.withColumn("passage", F.unhex(F.md5(text)))


def _drop_subsumed_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that score no higher than an enclosing passage that grants a licence.

    In isolation, one line of a notice may resemble the notice of a different licence.
    """
    scopes = ["file", "block", "run"]
    depth = F.col("depth")

    def enclosing_cosine(level: int) -> Column:
        grant_cosine = F.when(
            (depth == level) & (F.col("license") != RIGHTS_RESERVED), F.col("cosine")
        )
        return F.when(
            depth > level,
            F.max(grant_cosine).over(Window.partitionBy(*scopes[: level + 1])),
        )

    max_enclosing_cosine = F.greatest(
        F.lit(0.0), *map(enclosing_cosine, range(len(scopes)))
    )
    return matches.withColumn("around", max_enclosing_cosine).filter(
        F.col("cosine") > F.col("around")
    )


def _detect_declared_licenses(
    files: DataFrame, templates: DataFrame, full_texts: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the licences declared in each ``file``. Passages are deduplicated across files before scoring."""
    file_passages = materialize(_extract_passages(files), "passages")
    passages = file_passages.select("passage", "text").dropDuplicates(["passage"])
    candidates = _match_templates(passages, templates, min_cosine).union(
        _match_full_texts(passages, full_texts, min_cosine)
    )
    best_matches = (
        candidates.groupBy("passage")
        .agg(_best_match("license", "cosine").alias("best"))
        .select("passage", "best.*")
    )
    match_lookup = Lookup(materialize(best_matches, "matches"), "passage")
    matches = _drop_subsumed_matches(
        match_lookup.attach(file_passages.drop("text"), "inner").distinct()
    )
    block_cosine = F.max(F.when(F.col("depth") == 1, F.col("cosine"))).over(
        Window.partitionBy("file", "block", "license")
    )
    matches = matches.withColumns(
        {
            "shown": F.coalesce(block_cosine, "cosine"),
            "weak": F.col("license") == RIGHTS_RESERVED,
        }
    )
    best = _best_match("license", "shown", first=["weak"])
    declared = F.sort_array(F.collect_set("license"))
    by_file = matches.groupBy("file").agg(
        best.alias("best"), declared.alias("declared")
    )
    return by_file.select(
        "file", "best.license", F.col("best.shown").alias("cosine"), "declared"
    )


def _parent_directory(path: Column) -> Column:
    """Return the normalised parent: "/a/b" for "a/b/c", "./a//b/c" and "/a/b/c", or "" for a top-level file."""
    absolute_path = F.regexp_replace(F.concat(F.lit("/"), path), r"/(?:\.?/)++", "/")
    return F.regexp_replace(absolute_path, r"/[^/]*+\z", "")


def _find_nearest_licenses(file_licenses: DataFrame) -> DataFrame:
    """Return ``nearest`` for each directory: the best licence file in it, or in its closest ancestor that has one."""
    valid_files = file_licenses.dropna(subset=["repository", "directory"])
    license_files = valid_files.filter("is_license_file").groupBy(
        "repository", F.col("directory").alias("ancestor")
    )
    license_files = license_files.agg(
        _best_match("license", "path", "cosine").alias("best")
    )
    license_files = materialize(
        license_files.select("repository", "ancestor", "best.*"), "license-files"
    )
    depth = F.explode(F.sequence(F.lit(1), F.size(F.split("directory", "/")))).alias(
        "depth"
    )
    ancestors = (
        valid_files.select("repository", "directory").distinct().select("*", depth)
    )
    ancestors = ancestors.withColumn(
        "ancestor", F.expr("substring_index(directory, '/', depth)")
    )
    by_directory = (
        Lookup(license_files, "repository", "ancestor")
        .attach(ancestors, "inner")
        .groupBy("repository", "directory")
    )
    return materialize(
        by_directory.agg(
            F.max_by(F.struct("license", "path", "cosine"), "depth").alias("nearest")
        ),
        "directories",
    )
