import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ebbtide.llm.packing import WordTokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: odd white space, control characters, accents, apostrophes and a special token.
TEXTS = ["", "Größe, größe. GRÖSSE!", "a\xa0b\x85c\td\x0be\x1cf\x01g", "don't l'été ½x² ªµº 12a3..b", "σίγμας ΣΊΣ é İx 中文",
         "end<|endoftext|>end \n\n  end", " \n"]


def test_ids_are_those_of_the_tokenizer():
    library, words = Tokenizer.from_file(PATH), WordTokens(PATH)
    for texts in (TEXTS, TEXTS[::-1], TEXTS[:1]):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(pa.array(texts)).to_pylist()]
        assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_words_that_differ_in_case_and_punctuation_are_encoded_once():
    words = WordTokens(PATH)
    words.encode(pa.array(["Früh früh, FRÜH.", "(früh)"]))
    assert set(words.pieces) <= {"", "früh", ",", ".", "(", ")"} and not words.words


def test_a_full_table_is_started_anew():
    words, library = WordTokens(PATH, kept=3), Tokenizer.from_file(PATH)
    for text in ("one two", "three four one", "two five six seven"):
        assert np.frombuffer(words.encode(pa.array([text]))[0].as_py(), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
