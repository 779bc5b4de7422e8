"""Operators that prepare text, vectors and chats as language-model training data."""
