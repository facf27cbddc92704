"""Text rules shared by the decoders and operators."""

# All white space and separators of Unicode, which a plain \\s leaves out in part.
BLANK = r"\s\x1C-\x1F\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
