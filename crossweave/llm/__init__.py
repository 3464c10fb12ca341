"""Preparing training data for language models: cleaning, deduplicating, scoring, mixing and packing a corpus."""

from crossweave.llm.chat import ChatFormat, format_conversations, read_conversations
from crossweave.llm.conversation_repair import (
    EditCosts,
    Repair,
    repair_conversations,
    repaired_turns,
    summarize_repairs,
)
from crossweave.llm.embedding_dedup import ProjectionSearch, deduplicate_embeddings
from crossweave.llm.jaccard_join import (
    Shingling,
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_pairs,
)
from crossweave.llm.language_model import (
    LanguageModel,
    Training,
    score_documents,
    train_language_model,
)
from crossweave.llm.line_dedup import LineMatching, deduplicate_lines
from crossweave.llm.mixing import MixPlan, mix_sources
from crossweave.llm.packing import Packing, assemble_sequences, pack_documents
from crossweave.llm.pii import (
    SpanClassifier,
    find_personal_data,
    redact_personal_data,
    train_span_classifiers,
)
from crossweave.llm.pii_labelers import Detector, Gazetteer, Labeler, standard_detectors
from crossweave.llm.quality import QualityRules, clean_documents
from crossweave.llm.toxicity import (
    Lexicon,
    LexiconLearning,
    LexiconTable,
    learn_lexicon,
    score_toxicity,
)
from crossweave.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from crossweave.llm.whitening import Whitened, Whitening, whiten_embeddings

__all__ = [
    "ChatFormat",
    "Detector",
    "EditCosts",
    "Gazetteer",
    "Labeler",
    "LanguageModel",
    "Lexicon",
    "LexiconLearning",
    "LexiconTable",
    "LineMatching",
    "MixPlan",
    "Packing",
    "ProjectionSearch",
    "QualityRules",
    "Repair",
    "Shingling",
    "SpanClassifier",
    "Training",
    "Whitened",
    "Whitening",
    "assemble_sequences",
    "clean_documents",
    "deduplicate_archives",
    "deduplicate_embeddings",
    "deduplicate_lines",
    "drop_near_duplicates",
    "find_personal_data",
    "format_conversations",
    "learn_lexicon",
    "mix_sources",
    "near_duplicate_groups",
    "near_duplicate_pairs",
    "pack_documents",
    "read_archives",
    "read_conversations",
    "redact_personal_data",
    "repair_conversations",
    "repaired_turns",
    "resolve_revisits",
    "score_documents",
    "score_toxicity",
    "standard_detectors",
    "summarize_repairs",
    "train_language_model",
    "train_span_classifiers",
    "whiten_embeddings",
    "write_archives",
]
