"""Standard licence texts, headers and plain text about rights."""

from daypulse.llm import licenses

MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""

GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""

APACHE = """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0"""

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""

PLAIN = "All human rights matter to us in this town\nand to everybody who lives here.\n\nThe river is high."


def test_standard_texts_are_named(spark):
    rows = [(1, MIT), (2, GPL), (3, APACHE), (4, BSD), (5, PLAIN), (None, GPL), (6, None), (7, "Words.\nReleased under the MIT License.\nMore words.")]
    rows += [(100 + n, f"Plain words number {n} about hills, rivers and the {n} people of a town") for n in range(200)]
    got = licenses.scan_licenses(spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, row string, last int")).collect()
    families = {}
    for r in got:
        families.setdefault(r.doc_id, set()).add(r.family)
    assert families == {1: {"mit"}, 2: {"gpl-3.0"}, 3: {"apache-2.0"}, 4: {"bsd"}, None: {"gpl-3.0"}, 7: {"mit"}}
    assert [r.paragraph for r in got if r.doc_id == 7] == [1]
