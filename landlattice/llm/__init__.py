"""Prepare text corpora for training: filtering, deduplication, decontamination, scoring, packing and storage."""
