from __future__ import annotations

import numpy as np

from cartwheel.llm.tokens import encoder


def test_added_tokens_have_their_own_ids(tokenizer, plain_ids):
    texts = ["<|endoftext|> hi", "a <|endoftext|>", "a  <|endoftext|>\n b<|endoftext|><|endoftext|>Ü 漢", "<|endoftext>", "<|endoftext|", "hi"]
    encode = encoder(tokenizer)
    ids = [np.frombuffer(b, encode.dtype).tolist() for b in encode.encode(texts)]
    assert ids[0] == [50256, 23105]
    assert [[*i, 0] for i in ids] == [plain_ids(t) for t in texts]
