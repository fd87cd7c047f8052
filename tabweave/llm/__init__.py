"""Operators for preparing language-model training data: documents, pages, chats and vectors."""
