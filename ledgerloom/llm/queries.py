"""Entry points that run the corpus operators with production settings, given a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.alignment import align_tokens, count_pairs, describe_alignment
from ledgerloom.llm.boilerplate import remove_boilerplate
from ledgerloom.llm.jaccard import near_duplicate_groups
from ledgerloom.llm.language import fit_language_model, identify_languages
from ledgerloom.llm.mixing import MixConfig, plan_mix
from ledgerloom.llm.packing import tokenize_and_split, pack_pieces
from ledgerloom.llm.pii import bootstrap_tagger, find_personal_data
from ledgerloom.llm.pii.patterns import PATTERN_KINDS
from ledgerloom.llm.quality import evaluate_quality
from ledgerloom.llm.search import quantise, top_k
from ledgerloom.llm.simhash import simhash_groups
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.llm.tokens import get_vocabulary_path
from ledgerloom.llm.urls import filter_urls
from ledgerloom.session import new_work_dir

RECIPE = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)

SEQUENCE_LENGTH = 2_048
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
FILE_VOCABULARY = "byte_bpe_50k.json"
FILE_END_ID = 0
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"

URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow') AS rules (host, path, verdict)"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words used per document in a mix 1.5 times the corpus size, with source weights cycling 3, 1, 2."""
    usage = plan_mix(read_corpus_table(spark, data_dir), RECIPE).usage()
    return usage.withColumn(
        "shards", F.array_join(F.col("shards").cast("array<string>"), ",")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the pattern matches only."""
    docs = read_corpus_table(spark, data_dir)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(docs, bootstrap_tagger(docs)).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(matched, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(F.col("matched")), 256).alias("base_sha256"),
        format_spans(F.concat("matched", "tagged")).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    vocab_path = get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = tokenize_and_split(
        read_corpus_table(spark, data_dir), vocab_path, PACKING_END_ID, SEQUENCE_LENGTH
    )
    checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksums, SEQUENCE_LENGTH)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of every 50th embedding, by integer inner product."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, returning each text with its original and removed line counts."""
    return remove_boilerplate(
        read_corpus_table(spark, data_dir).select("doc_id", "source", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's trust and distrust scores."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as bit-packed token files, then read back each document's offset and checksum."""
    token_dir = output_dir or new_work_dir(spark, "tokens")
    vocab_path = get_vocabulary_path(FILE_VOCABULARY, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir), token_dir, vocab_path, FILE_END_ID
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and the limits for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "outliers")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with Jaccard similarity of at least 0.75 on five-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its group, linking those within Hamming distance 4."""
    groups = simhash_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers, reporting how common its links are and a group digest."""
    vocab_paths = (
        get_vocabulary_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS
    )
    aligned = align_tokens(read_corpus_table(spark, data_dir), *vocab_paths)
    digest_expr = "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    return describe_alignment(aligned, count_pairs(aligned), groups_as=digest_expr)
