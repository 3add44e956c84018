"""Operators that prepare text, chats, urls and vectors for model training."""
