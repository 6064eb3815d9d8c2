"""Named queries of this subpackage; each takes ``(spark, data_dir)`` and reads whole tables."""

from ledgerlake.llm.decontamination import benchmark_leaks
from ledgerlake.llm.language_id import document_languages
from ledgerlake.llm.language_model import document_scores
from ledgerlake.llm.merkle_manifest import document_manifest
from ledgerlake.llm.near_duplicates import document_near_duplicates
from ledgerlake.llm.piece_encoding import document_tokens
from ledgerlake.llm.repeated_passages import document_passages
from ledgerlake.llm.toxicity import document_toxicity
from ledgerlake.llm.url_rules import page_verdicts
from ledgerlake.llm.vector_duplicates import embedding_near_duplicates
from ledgerlake.llm.web_archive import archived_pages
from ledgerlake.llm.whitening import embedding_whitening
from ledgerlake.llm.word_passages import document_word_passages

__all__ = ["archived_pages", "benchmark_leaks", "document_languages", "document_manifest", "document_near_duplicates", "document_passages",
           "document_scores", "document_tokens", "document_toxicity", "document_word_passages", "embedding_near_duplicates",
           "embedding_whitening", "page_verdicts"]
