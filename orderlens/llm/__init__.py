"""Operations a training-data pipeline needs: search, counting, tokenizing, packing,
main-text extraction, secret and personal-data scans, deduplication and language ID.

Nothing else in the library imports this subpackage.
"""
