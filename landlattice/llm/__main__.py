"""Run a corpus job on a data directory, or list the available jobs."""

from landlattice.__main__ import main
from landlattice.llm.decontamination import benchmark_contamination
from landlattice.llm.fingerprints import document_fingerprints
from landlattice.llm.jaccard import near_duplicate_groups
from landlattice.llm.language_model import language_model_scores
from landlattice.llm.manifest import document_manifest
from landlattice.llm.neighbours import nearest_vectors
from landlattice.llm.packing import packed_sequences
from landlattice.llm.periodic_runs import repetitive_documents
from landlattice.llm.pii import pseudonymized_documents
from landlattice.llm.quality import quality_scores
from landlattice.llm.sharding import document_shards
from landlattice.llm.substrings import repeated_passages
from landlattice.llm.warc import archived_pages

JOBS = {
    job.__name__: job
    for job in (
        archived_pages,
        quality_scores,
        language_model_scores,
        near_duplicate_groups,
        document_fingerprints,
        repeated_passages,
        repetitive_documents,
        benchmark_contamination,
        pseudonymized_documents,
        nearest_vectors,
        packed_sequences,
        document_shards,
        document_manifest,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS, package=__package__)
