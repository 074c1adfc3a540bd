"""Byte-level BPE encoding and decoding, with frequent words compiled into a transducer."""
