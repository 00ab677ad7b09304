"""DataFrame operators of the click job; each works on batch and streaming input."""
