"""Readers that normalize block files, block feeds and node responses to one nested block schema."""
