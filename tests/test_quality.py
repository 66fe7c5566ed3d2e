"""Member names of JSON lines at any depth."""

from faultline.operators import quality


def test_member_names_at_any_depth_and_of_members_that_vary(spark):
    lines = ['{"a":{"b":{"c":{"d":{"e":{"f":{"g":{"h":1}}}}}}},"s":"{\\"q\\":1}","n":null,"l":[{"x":1}]}',
             '{"s":2,"v":{"w":{"x y":1}}}', '{"v":"text"}']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert sorted(r[0] for r in quality.member_names(df).collect()) == ["a_b_c_d_e_f_g_h", "l", "n", "s", "v", "v_w_x y"]
    assert quality.member_names(df.where("false")).count() == 0


def test_member_names_with_quotes(spark):
    # Names made up for the test; some are objects in one line and something else in another.
    lines = ['{"it\'s":{"a":1},"p\'q":{"r":1},"say \\"x\\"":{"b":null},"semi;colon":{"c d":2}}', '{"it\'s":3,"say \\"x\\"":null}']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    names = {r[0] for r in quality.member_names(df).collect()}
    assert {"it's", "it's_a", "p'q_r", 'say "x"', 'say "x"_b', "semi;colon_c d"} <= names
