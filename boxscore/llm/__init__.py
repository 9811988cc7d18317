"""Operators that prepare text, chats and embeddings for model training."""
