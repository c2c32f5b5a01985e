"""Corpus jobs: each takes a Spark session and a directory of tables, and returns the full result as a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, regexp_replace

from millrace.frames import project
from millrace.llm import chat, pieces
from millrace.llm.collocations import find_collocations
from millrace.llm.decontamination import find_contamination
from millrace.llm.language_id import LanguageModel
from millrace.llm.lexical_search import ranked_search
from millrace.llm.line_dedup import deduplicate_lines
from millrace.llm.lm_scoring import cross_entropy_difference
from millrace.llm.neighbours import NeighbourIndex
from millrace.llm.quality import QualityModel
from millrace.llm.secret_scan import find_secrets
from millrace.llm.simhash import find_near_duplicate_groups
from millrace.llm.url_filter import judge_urls

# Holdout split: one fifth of the documents, whose labels must not be used for training.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"

# Language ID holdout split: one third of the documents, whose language labels must not be used for training.
LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Words that mark a page as advertising for gambling, drugs or pornography.
SPAM_WORDS = ("casino", "bets", "betting", "pills", "viagra", "porn", "xxx")

# DuckDB SQL equivalent of `measure_benchmark_contamination`, over the `documents` and `benchmark` tables.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents
        UNION ALL BY NAME SELECT coalesce(item_id::VARCHAR, '') AS item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, words[place:place + 12] AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS place FROM worded)
    WHERE item_id IS NOT NULL AND len(words) > 0
), passages AS (
    SELECT doc_id, unnest([{place: i, phrase: words[i:i + size - 1]} FOR i IN range(1, len(words) - size + 2)],
        max_depth := 2)
    FROM worded JOIN (SELECT DISTINCT len(phrase) AS size FROM windows) ON size <= len(words)
    WHERE item_id IS NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS word FROM passages JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE item_id IS NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

# DuckDB SQL equivalent of `find_phrase_collocations`, over the `documents` table.
PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest(flatten([[words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]
        FOR size IN [1, 2, 3]])) AS words FROM pieces)
    GROUP BY ALL
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), absorbing AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a AS longer FROM candidates WHERE len(words) = 3
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    ANTI JOIN absorbing ON absorbing.lang = c.lang AND absorbing.words = c.words AND 100 * longer >= 50 * a
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

# DuckDB SQL equivalent of `rank_documents`, over the `documents` and `benchmark` tables.
RANKED_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT DISTINCT item_id, text FROM benchmark)
), postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(tf) OVER (PARTITION BY doc_id) AS size, sum(tf) OVER () AS all_terms,
        count(*) OVER (PARTITION BY term) AS df, count(DISTINCT doc_id) OVER () AS all_docs
    FROM terms WHERE doc_id IS NOT NULL GROUP BY doc_id, term
), scores AS (
    SELECT asked.item_id, postings.doc_id, sum(floor(1000 * ln((2 * all_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * size * all_docs // all_terms))))::BIGINT AS score
    FROM terms asked JOIN postings USING (term) WHERE asked.doc_id IS NULL GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return NeighbourIndex(embeddings).search(embeddings.where("vec_id % 20 = 0"))


def classify_urls(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Decide whether to keep each page using `rules`, falling back to the spam labels under its path template."""
    labelled = read(spark, data_dir, "pages").select(
        "page_id", "url", _is_likely_spam(col("html")).alias("bad")
    )
    return judge_urls(labelled, rules).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def encode_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    encoded = pieces.encode(
        read(spark, data_dir, "documents"), pieces.Vocabulary.load(model_path)
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trips")


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference: documents labelled high quality vs. the rest of the corpus."""
    positive_labels = read(spark, data_dir, "labels").where(
        f"quality = 1 AND NOT {HELD_OUT}"
    )
    return cross_entropy_difference(read(spark, data_dir, "documents"), positive_labels)


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that duplicate earlier ones from each document."""
    return deduplicate_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def find_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and the smallest id in its group of near duplicates."""
    groups = find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return project(
        groups,
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the strong matches."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = ("assign", "access", "hex")
    return project(
        find_secrets(read(spark, data_dir, "documents")),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
            for kind in kinds
        },
        base_sha256=f"sha2({format_spans_sql('filter(spans, span -> span.strong)')}, 256)",
        spans=format_spans_sql("spans"),
    )


def measure_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return project(
        contamination,
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="contaminated",
    )


def compute_chat_digests(events: DataFrame) -> DataFrame:
    """Render the conversations in an event log, then hash the turns and loss-masked text parsed from each."""
    examples = chat.render(chat.replay_events(events))
    parsed = examples.withColumns(
        {
            "turns": chat.parse_turns(examples.formatted),
            "learned": chat.extract_masked_text(examples.formatted, examples.loss_mask),
        }
    )
    return project(
        parsed,
        "conv_id",
        n_turns="bigint(size(turns))",
        turns_sha256=r"sha2(array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), ''), 256)",
        loss_chars="bigint(length(learned))",
        loss_sha256="sha2(learned, 256)",
        formatted_chars="bigint(length(formatted))",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    docs = read(spark, data_dir, "documents")
    scored = fit_quality_model(docs, read(spark, data_dir, "labels")).score(docs)
    return project(scored, "doc_id", f"{HELD_OUT} AS held_out", "score", "predicted")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a classifier on `docs` using the `quality` labels that are not held out."""
    return QualityModel.fit(
        docs, project(labels.where(f"NOT {HELD_OUT}"), "doc_id", label="quality")
    )


def find_phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations for each language."""
    return find_collocations(read(spark, data_dir, "documents"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text and flag whether its label was held out from training."""
    docs = read(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.where(f"NOT {LANGUAGE_HELD_OUT}")).predict(
        docs
    )
    return project(
        predictions,
        "doc_id",
        f"{LANGUAGE_HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "family",
    )


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return ranked_search(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def _is_likely_spam(html: Column) -> Column:
    """Heuristically flag unlabelled pages whose visible text contains a spam word or is more than 10% symbols."""
    visible_text = regexp_replace(html, "<[^<>]*>", " ")
    symbol_count = length(regexp_replace(visible_text, r"[^|#$%&*!]+", ""))
    return visible_text.rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b") | (
        10 * symbol_count > length(visible_text)
    )
