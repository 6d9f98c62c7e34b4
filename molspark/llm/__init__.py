"""Preparation of text corpora for language models: tokens, chats, filters, extraction, duplicates and search."""
