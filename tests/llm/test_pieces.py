import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from parley.llm.pieces import Aligner, encode_pieces
from tests.llm.conftest import ODD_TEXTS


def test_ids_round_trip_and_spans(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids string")
    for r in encode_pieces(docs, path).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        ids, offsets = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.offsets, "<u4")
        assert ids.tolist() == model.encode(text, add_bos=True, add_eos=True)
        assert r.decoded == model.decode(ids.tolist())
        spans = [text.encode()[a:b] for a, b in zip(offsets, offsets[1:])]
        assert b"".join(spans) == text.encode()
        for i, span in zip(ids.tolist()[2:-1], spans[2:]):  # the first piece may hold the added space
            if not model.is_byte(i):
                assert model.id_to_piece(i).replace("▁", " ").encode() == span
    assert encode_pieces(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("squeeze", [False, True])
def test_compiled_character_map_aligns_like_the_library(squeeze):
    own = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=squeeze
    )
    spec = sentencepiece_model_pb2.NormalizerSpec()
    spec.ParseFromString(own.serialized_normalizer_spec())
    aligner = Aligner(spec)
    for text in [t for t in ODD_TEXTS if t and len(t) < 100] + ["ﬁne ½ ①  ｶﾞ Å é", "  ①② "]:
        result, offsets = own.Normalize(text, with_offsets=True)
        found = aligner.offsets(text.encode())
        assert len(found) == len(result.encode()) + 1, text
        starts = np.cumsum([0, *(len(c.encode()) for c in result)])
        chars = [len(text.encode()[:at].decode(errors="ignore")) for at in found[starts]]
        assert chars[: len(result)] == list(offsets)[: len(result)], text
