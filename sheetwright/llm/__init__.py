"""Prepare text corpora for language model training: cleaning, deduplication, auditing, mixing and tokenisation.

This package requires the ``llm`` extra and is not imported by the rest of sheetwright.
"""

from sheetwright.llm.byte_bpe import decode_tokens, encode_texts, load_ranks
from sheetwright.llm.chat import (
    ChatTemplate,
    RoleFormat,
    format_conversations,
    validate_conversations,
)
from sheetwright.llm.exact_dedup import drop_exact_copies, find_exact_copies
from sheetwright.llm.filter_audit import audit_filters, flag_documents
from sheetwright.llm.host_rules import Rules, apply_host_rules
from sheetwright.llm.language import identify_languages, learn_language_profiles
from sheetwright.llm.mixing import (
    apply_mixture,
    cycling_weights,
    named_weights,
    plan_mixture,
)
from sheetwright.llm.page_diff import extract_main_text
from sheetwright.llm.postings import BlockIndex
from sheetwright.llm.quality import (
    drop_low_quality,
    score_quality,
    train_quality_classifier,
)
from sheetwright.llm.search import SearchSettings, rank_documents
from sheetwright.llm.simhash import SimHashSettings, drop_near_copies, find_near_copies
from sheetwright.llm.suffix_dedup import PassageSettings, remove_repeated_passages
from sheetwright.llm.token_counts import count_tokens

__all__ = [
    "BlockIndex",
    "ChatTemplate",
    "PassageSettings",
    "RoleFormat",
    "Rules",
    "SearchSettings",
    "SimHashSettings",
    "apply_host_rules",
    "apply_mixture",
    "audit_filters",
    "count_tokens",
    "cycling_weights",
    "decode_tokens",
    "drop_exact_copies",
    "drop_low_quality",
    "drop_near_copies",
    "encode_texts",
    "extract_main_text",
    "find_exact_copies",
    "find_near_copies",
    "flag_documents",
    "format_conversations",
    "identify_languages",
    "learn_language_profiles",
    "load_ranks",
    "named_weights",
    "plan_mixture",
    "rank_documents",
    "remove_repeated_passages",
    "score_quality",
    "train_quality_classifier",
    "validate_conversations",
]
