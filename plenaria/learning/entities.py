"""People, places and organisations in the transcripts, found without a roster or a language model.

A name is a run of capitalised words, and a cue beside it tells its type. The corpus fills the gaps
that this leaves. It shows which words are ordinary ones, so that the word that opens a sentence is
not taken for a name and lines written all in one case get their capitals back. And the names that
do have a cue somewhere teach in which company each type appears, which types all the others.
"""

import re

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    try_element_at,
    when,
)

from plenaria.columns import COUNCIL_KEY
from plenaria.functions.outcomes import percentage
from plenaria.functions.spelling import fold_case_and_accents
from plenaria.functions.text import LETTER_PATTERN, extract_words
from plenaria.labels import MONTH_NAMES
from plenaria.scale.groups import first_per_key
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize

PERSON = "person"
PLACE = "place"
ORGANISATION = "organisation"

# The types as readers mark them.
_ENTITY_TYPE_BY_TAG = {"PER": PERSON, "LOC": PLACE, "ORG": ORGANISATION}

# Cues: what precedes the name of a person or a place, what follows a name in a roll call, and the
# words with which the name of an organisation begins.
_TITLES = (
    r"vereadora?|prefeit[oa]|president[ea]|secretári[oa]|deputad[oa]|governadora?|senhora?"
    r"|doutora?|[ds]ra?\.|professora?|pastora?|mestr[ea]|autoria\sde"
)
_PLACE_DESIGNATORS = (
    "bairro|vila|estrada|rua|avenida|praça|alto|distrito|município|cidade"
)
_ROLL_CALL_ANSWERS = "presente|ausente"
_INSTITUTIONS = (
    "câmara prefeitura secretaria comissão conselho poder mesa tribunal ministério associação "
    "sindicato instituto fundação universidade escola hospital"
).split()

# Often capitalised, but no names: what qualifies an office, forms of address, and documents.
_OFFICE_QUALIFIERS = "municipal|estadual|federal|geral|interin[oa]"
_HONORIFICS = (
    "excelência|excelentíssim[oa]|vossa|vice|senhor[ea]s|vereador[ea]s|[ds]ra?"
)
_DOCUMENT_TERMS = (
    "projeto lei emenda requerimento indicação moção decreto ofício ata sessão ordem hino"
).split()

# Adverbs that open sentences. With the stop words, they are ordinary even in a tiny corpus.
_SENTENCE_STARTERS = "ontem hoje amanhã agora então assim ainda aqui ali lá antes porém contudo logo".split()

# What the word before a name, or its shape, suggests until the corpus has shown better.
_SEED_CONTEXT_FEATURES = {
    PLACE: ["after em", "after no", "after na", "after ao", "after até", "after para"],
    PERSON: ["after com", "after por", "after segundo", "shape full name"],
    ORGANISATION: ["after da", "after pela", "after à", "after empresa"],
}

# Follows a capital that was guessed. It is an invisible combining mark, so folding drops it.
_TRUECASE_MARKER = "\N{COMBINING GRAPHEME JOINER}"

_SINGLE_CASE_LINE_PATTERN = r"(?md)^(?:[^\p{Lu}\n]++|[^\p{Ll}\n]++)$"
_PARTICLE_PATTERN = r"(?:d[aeo]s?\s)?"
# A capitalised word; one before a colon is a label, such as a speaker's, and continues no name.
_NAME_WORD_PATTERN = (
    rf"(?=\p{{Lu}})(?!(?i:{_TITLES}|{_HONORIFICS})(?!{LETTER_PATTERN}))"
    r"\p{Lu}\p{M}*+\p{Ll}[\p{Ll}\p{M}]*+"
)
_NAME_PATTERN = rf"{_NAME_WORD_PATTERN}(?:(?!\n{_NAME_WORD_PATTERN}:)\s{_PARTICLE_PATTERN}{_NAME_WORD_PATTERN})*+"
# Capitals amid lower case, other than the abbreviations for a bill and a doctor.
_ACRONYM_PATTERN = rf"(?=[A-Z])(?<=\p{{Ll}}\s|\A)(?!PL[^A-Z]|DRA?\.)[A-Z]{{2,6}}+(?!\s*+\p{{Lu}}|{LETTER_PATTERN})"

# Its groups are a title, a kind of place, any other word before the name, the name, and the answer
# to a roll call.
_CANDIDATE_PATTERN = (
    rf"(?U)(?<!{LETTER_PATTERN})"
    rf"(?:(?i:({_TITLES})\s(?:(?:{_OFFICE_QUALIFIERS})\s)?)++|(?i:({_PLACE_DESIGNATORS}))\s{_PARTICLE_PATTERN}"
    rf"|(\p{{Ll}}{LETTER_PATTERN}*+,?)\s(?=\p{{Lu}})(?!(?i:{_PLACE_DESIGNATORS})\s))?"
    rf"({_NAME_PATTERN}|{_ACRONYM_PATTERN})"
    rf"(,\s(?:{_ROLL_CALL_ANSWERS}))?"
)

_ENTITY_KEY = [*COUNCIL_KEY, "key"]


def named_entities(transcripts: DataFrame) -> DataFrame:
    """One row per transcript, ``entity`` and ``entity_type``, with the number of mentions.

    ``n_cued`` of the mentions had a cue. The others have the type that the name's cues in the
    council's sessions give it or, if it has none, the type of the names that keep such company.
    Spellings that differ only in case or accents are one entity, spelled as it most often is there.
    """
    readable = transcripts.filter(isnotnull("text")).select(
        "transcript_id", *COUNCIL_KEY, "text"
    )
    ordinary = materialize(_find_lowercase_words(readable))
    found = materialize(
        _extract_entity_mentions(_truecase_transcripts(readable, ordinary), ordinary)
    )

    # A guessed capital, or one that opens a sentence, does not make a name by itself.
    evident = found.filter("is_evident")
    spelled = _get_weighted_mode(
        evident, "entity", when(col("is_guessed"), 0.01).otherwise(1)
    )
    cued = materialize(
        _get_weighted_mode(evident.filter(isnotnull("cued_type")), "cued_type")
    )
    types = cued.toDF(*_ENTITY_KEY, "usual_type").union(
        _infer_types_from_context(evident, cued)
    )
    return (
        lookup(
            found.drop("entity"),
            spelled.join(types, _ENTITY_KEY, "left"),
            _ENTITY_KEY,
            "inner",
        )
        .withColumn("entity_type", coalesce("cued_type", "usual_type", lit(PERSON)))
        .groupBy("transcript_id", *COUNCIL_KEY, "entity", "entity_type")
        .agg(
            F.sum("n").alias("n_mentions"),
            F.sum(when(isnotnull("cued_type"), col("n")).otherwise(0)).alias("n_cued"),
        )
    )


def evaluate_entities(entities: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per type, how many names that readers marked in a transcript were found, and typed alike."""
    key = fold_case_and_accents(regexp_replace("entity", r"(?U)\s", " ")).alias("key")
    types = map_from_arrays(
        lit(list(_ENTITY_TYPE_BY_TAG)), lit(list(_ENTITY_TYPE_BY_TAG.values()))
    )
    marked = (
        reviews.select("transcript_id", inline("marks"))
        .select(
            "transcript_id",
            key,
            try_element_at(types, "entity_type").alias("entity_type"),
        )
        .dropna()
        .distinct()
    )
    found = entities.select("transcript_id", key, "entity_type").groupBy(
        "transcript_id", "key"
    )
    found = found.agg(collect_set("entity_type").alias("found_as"))
    tally = (
        marked.join(found, ["transcript_id", "key"], "left")
        .groupBy("entity_type")
        .agg(
            count("*").alias("n_marked"),
            count("found_as").alias("n_found"),
            count_if(array_contains("found_as", col("entity_type"))).alias("n_right"),
        )
    )
    return tally.withColumn("recall_pct", percentage("n_right", "n_marked"))


def _find_lowercase_words(transcripts: DataFrame) -> DataFrame:
    """Every ``word`` that lines of mixed case more often write small than capitalise in passing."""
    written = rf"(?U)(?<!{LETTER_PATTERN})(?:\p{{Ll}}|(?<=[\p{{Ll}},] )\p{{Lu}}){LETTER_PATTERN}*+"
    mixed = regexp_replace("text", _SINGLE_CASE_LINE_PATTERN, "")
    uses = transcripts.select(
        explode(array_distinct(regexp_extract_all(mixed, lit(written), 0))).alias(
            "written"
        )
    )
    word = lower("written")
    lead = F.sum(when(word == col("written"), col("count")).otherwise(-col("count")))
    learned = (
        uses.groupBy("written")
        .count()
        .groupBy(word.alias("word"))
        .agg(lead.alias("lead"))
    )
    listed = " ".join(
        [*StopWordsRemover.loadDefaultStopWords("portuguese"), *_SENTENCE_STARTERS]
    )
    given = transcripts.sparkSession.range(1).select(explode(split(lit(listed), " ")))
    return learned.filter("lead >= 0").select("word").union(given).distinct()


def _truecase_transcripts(transcripts: DataFrame, ordinary: DataFrame) -> DataFrame:
    """In lines that are all in one case, capitalise exactly the words that are not ordinary."""
    caseless = array_join(
        regexp_extract_all("text", lit(_SINGLE_CASE_LINE_PATTERN), 0), "\n"
    )
    used = explode(array_distinct(extract_words(lower(caseless)))).alias("word")
    cues = "|".join(
        [
            _TITLES,
            _HONORIFICS,
            _OFFICE_QUALIFIERS,
            _PLACE_DESIGNATORS,
            _ROLL_CALL_ANSWERS,
        ]
    )
    small = ordinary.filter(~col("word").isin(_INSTITUTIONS))
    unusual = (
        lookup(transcripts.select("transcript_id", used), small, ["word"], "left_anti")
        .filter(~col("word").rlike(rf"\A(?:{cues})\z"))
        .groupBy("transcript_id")
        .agg(collect_list("word").alias("unusual"))
    )
    affected = when(isnotnull("unusual"), col("text"))
    restored = arrow_udf(_truecase_batch, "string")(affected, "unusual")
    return transcripts.join(materialize(unusual), "transcript_id", "left").select(
        "transcript_id", *COUNCIL_KEY, coalesce(restored, "text").alias("text")
    )


def _truecase_batch(texts: pa.Array, unusual: pa.Array) -> pa.Array:
    """Spark would search the list for every word; a set keeps a long text linear."""
    word = re.compile(r"(?:[^\W\d_]|[\u0300-\u036f])+")

    def restore(text: str, names: list[str]) -> str:
        capitalised = {
            name: name[0].upper() + _TRUECASE_MARKER + name[1:] for name in names
        }
        return "\n".join(
            (
                word.sub(
                    lambda match: capitalised.get(match[0], match[0]), line.lower()
                )
                if line.islower() or line.isupper()
                else line
            )
            for line in text.split("\n")
        )

    pairs = zip(texts.to_pylist(), unusual.to_pylist())
    return pa.array(
        [text and restore(text, names) for text, names in pairs], pa.string()
    )


def _extract_entity_mentions(transcripts: DataFrame, ordinary: DataFrame) -> DataFrame:
    """Each transcript's candidate names, with their number ``n``, cue and the word ``before``."""
    matches = explode(regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)).alias(
        "match"
    )
    groups = regexp_replace("match", _CANDIDATE_PATTERN, "$1;$2;$3;$4;$5")
    parts = split(
        regexp_replace(replace(groups, lit(_TRUECASE_MARKER)), r"(?U)\s", " "), ";"
    )
    title, place_kind, before, name, answer = (
        get("parts", group) for group in range(5)
    )
    candidates = (
        transcripts.select("transcript_id", *COUNCIL_KEY, matches)
        .groupBy("transcript_id", *COUNCIL_KEY, "match")
        .agg(count("*").alias("n"))
        .withColumn("parts", parts)
        .withColumn("word", lower(substring_index(name, " ", 1)))
    )
    head = col("word")
    is_ordinary = isnotnull("is_ordinary")
    is_single = ~name.contains(" ")
    is_institution = head.isin(_INSTITUTIONS)
    cued_type = (
        when(
            is_institution & ~is_single | name.rlike(r"\A[A-Z]+\z") & ~is_ordinary,
            ORGANISATION,
        )
        .when((title != "") | (answer != ""), PERSON)
        .when(place_kind != "", PLACE)
    )
    is_uncued = isnull("cued_type")
    is_guessed = col("match").contains(_TRUECASE_MARKER)
    has_idle_head = (
        is_uncued & (is_ordinary | is_institution) & (is_single | (before == ""))
    )
    headless = regexp_replace(name, rf"\A\S+ ?{_PARTICLE_PATTERN}", "")
    entity = when(has_idle_head, headless).otherwise(name)
    is_evident = ~is_uncued | ~is_guessed & (~is_single | (before != ""))
    return (
        lookup(candidates, ordinary.withColumn("is_ordinary", lit(True)), ["word"])
        .withColumn("cued_type", cued_type)
        .filter(~head.rlike(rf"\A(?:{_OFFICE_QUALIFIERS})\z"))
        .filter(~(is_uncued & head.isin(*_DOCUMENT_TERMS, *MONTH_NAMES)))
        .select(
            *("transcript_id", *COUNCIL_KEY, "n", "cued_type"),
            entity.alias("entity"),
            before.alias("before"),
            is_guessed.alias("is_guessed"),
            is_evident.alias("is_evident"),
        )
        .filter("entity != ''")
        .withColumn("key", fold_case_and_accents("entity"))
    )


def _get_weighted_mode(
    mentions: DataFrame, column: str, weight: Column | int = 1
) -> DataFrame:
    votes = mentions.groupBy(*_ENTITY_KEY, column).agg(
        F.sum(col("n") * weight).alias("votes")
    )
    return first_per_key(votes, _ENTITY_KEY, [F.round("votes", 6).desc(), column]).drop(
        "votes"
    )


def _infer_types_from_context(mentions: DataFrame, cued: DataFrame) -> DataFrame:
    """Type each name without a cue by a vote of its clues, weighted by what they mean elsewhere."""
    clues = array(
        when(col("before") != "", concat(lit("after "), "before")),
        concat(lit("name "), "key"),
        concat(lit("first word "), substring_index("key", " ", 1)),
        when(col("entity").rlike(r"\A\S+ \p{Lu}"), "shape full name"),
    )
    seen = mentions.select(
        *_ENTITY_KEY, explode(array_compact(clues)).alias("clue")
    ).distinct()
    seen = materialize(lookup(seen, cued, _ENTITY_KEY))
    seeds = [
        (clue, kind)
        for kind, listed in _SEED_CONTEXT_FEATURES.items()
        for clue in listed
    ]
    seeds = mentions.sparkSession.createDataFrame(
        pa.table(list(zip(*seeds)), ["clue", "kind"])
    )
    share = col("count") / (F.sum("count").over(Window.partitionBy("clue")) + 1)
    meanings = (
        seeds.union(seen.filter(isnotnull("cued_type")).select("clue", "cued_type"))
        .groupBy("clue", "kind")
        .count()
        .select("clue", "kind", share.alias("n"))
    )
    votes = lookup(seen.filter(isnull("cued_type")), meanings, ["clue"], "inner")
    return _get_weighted_mode(votes, "kind")
